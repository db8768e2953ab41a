WITH stale AS (
  SELECT t.*, l.analysis_result_id AS latest_result_id,
         (SELECT min(task_id) FROM review_tasks n
          WHERE n.analysis_id = t.analysis_id AND n.analysis_result_id = l.analysis_result_id
            AND n.transaction_id = t.transaction_id AND n.row_id = t.row_id) AS newer_task_id
  FROM review_tasks t JOIN ({{latest_runs}}) l USING (analysis_id)
  WHERE status = 'OPEN' AND row_id IS NOT NULL AND t.analysis_result_id <> l.analysis_result_id
)
SELECT task_id, analysis_id, row_id, latest_result_id, risk AS current_risk, newer_task_id,
       CASE WHEN newer_task_id IS NOT NULL THEN 'RETASKED' WHEN r.rowid IS NULL THEN 'GONE'
            WHEN risk >= 1500 THEN 'STILL_RISKY' ELSE 'BELOW_FLOOR' END AS outcome
FROM stale
LEFT JOIN ({{line_results}}) r ON r.analysis_result_id = latest_result_id AND r.rowid = row_id
