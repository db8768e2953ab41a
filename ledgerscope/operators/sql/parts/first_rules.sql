SELECT * FROM ({{rules}})
QUALIFY position = min(position) OVER (PARTITION BY request_id, company_code)
