WITH chosen AS (
  SELECT analysis_id, min(request_id) AS request_id
  FROM ({{requests}}) JOIN analysis_runs USING (analysis_result_id) GROUP BY ALL
)
SELECT analysis_id, rowid AS row_id, transaction_id, risk, assigned_id
FROM ({{scored_ledger}})
JOIN chosen USING (analysis_id)
LEFT JOIN ({{first_rules}}) USING (request_id, company_code)
WHERE risk >= 1500 AND effective_date BETWEEN '2022-04-01' AND '2022-05-31'
