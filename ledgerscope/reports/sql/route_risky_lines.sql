SELECT request_id, rowid, txid, risk, company_code, email, outcome, assigned_id
FROM ({{routed_lines}})
