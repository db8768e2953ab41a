WITH candidates AS (
  SELECT *, rowid AS row_id, txid AS transaction_id
  FROM ({{routed_lines}}) JOIN analysis_runs USING (analysis_result_id)
  WHERE run_state = 'COMPLETED'
  QUALIFY request_id = min(request_id) OVER (PARTITION BY analysis_result_id)
)
SELECT analysis_result_id, row_id, transaction_id, analysis_id, assigned_id, 'ENTRY' AS task_type,
       'OPEN' AS status
FROM candidates
ANTI JOIN review_tasks USING (analysis_id, analysis_result_id, transaction_id, row_id)
WHERE outcome = 'ROUTED'
