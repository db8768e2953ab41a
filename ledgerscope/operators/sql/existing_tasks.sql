SELECT * FROM review_tasks
SEMI JOIN ({{task_candidates}}) USING (analysis_id, analysis_result_id, transaction_id, row_id)
