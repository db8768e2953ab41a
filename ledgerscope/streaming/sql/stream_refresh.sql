SELECT analysis_id, rowid, txid, risk, effective_date, company_code FROM ({{scored_ledger}})
