SELECT task_id, first_value(task_id) OVER by_age AS kept_task_id, analysis_result_id,
       transaction_id, row_id, count(*) OVER twins AS copies,
       assigned_id IS NOT DISTINCT FROM first_value(assigned_id) OVER by_age AS same_assignee,
       bool_or(status = 'CONFIRMED') OVER twins AND bool_or(status = 'DISMISSED') OVER twins
         AS conflicting
FROM review_tasks
WINDOW twins AS (PARTITION BY analysis_id, analysis_result_id, transaction_id, row_id),
       by_age AS (twins ORDER BY created_at, task_id)
QUALIFY task_id <> kept_task_id
