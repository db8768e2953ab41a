SELECT assigned_id, request_id, position, company_code AS value, email, outcome,
       count(task_id) AS tasks
FROM ({{rules}}) LEFT JOIN review_tasks USING (assigned_id)
GROUP BY ALL
