SELECT request_id, host, analysis_result_id, count(task_id) AS tasks
FROM ({{requests}}) LEFT JOIN review_tasks USING (analysis_result_id)
GROUP BY ALL
