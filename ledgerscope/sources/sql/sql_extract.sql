SELECT rowid, analysis_id, transaction_id, account_id, debit, credit, currency_code
FROM ({{lines}}) JOIN analyses USING (analysis_id) WHERE journal = 'MANUAL'
