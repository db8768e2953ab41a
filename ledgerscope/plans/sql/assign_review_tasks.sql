WITH candidates AS (
  SELECT *, rowid AS row_id, txid AS transaction_id
  FROM ({{routed_lines}})
  JOIN analysis_runs USING (analysis_result_id) JOIN analyses USING (analysis_id)
  WHERE effective_date BETWEEN '2022-04-01' AND '2022-05-31'
), accepted AS (
  SELECT * FROM candidates
  WHERE request_id NOT IN (SELECT request_id FROM ({{rules}}) WHERE outcome <> 'ROUTED')
    AND request_id NOT IN (SELECT request_id FROM candidates WHERE outcome = 'NO_RULE')
)
SELECT analysis_result_id, row_id, transaction_id, analysis_id, c.engagement_id, request_id,
       task_id AS existing_task_id, coalesce(status, 'OPEN') AS status,
       if(task_id IS NULL, c.assigned_id, t.assigned_id) AS assigned_id
FROM accepted c
LEFT JOIN review_tasks t USING (analysis_id, analysis_result_id, transaction_id, row_id)
QUALIFY row_number() OVER (PARTITION BY analysis_result_id, row_id ORDER BY request_id, task_id) = 1
