SELECT * FROM review_tasks WHERE status = 'OPEN' AND task_type = 'ENTRY'
