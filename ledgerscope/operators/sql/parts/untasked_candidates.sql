SELECT * FROM ({{task_candidates}})
ANTI JOIN review_tasks USING (analysis_id, analysis_result_id, transaction_id, row_id)
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY assigned_id) = 1
