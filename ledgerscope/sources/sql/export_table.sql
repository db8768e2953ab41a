SELECT analysis_result_id, txid, risk, effective_date
FROM result_rows WHERE logical_name = 'gl_journal_tx' AND risk >= 3000
