SELECT task_id, assigned_id, email, transaction_id, row_id, risk, label,
       engagement_link || '/analysis/' || t.analysis_result_id || '/analyze/risk-overview?' AS link
FROM review_tasks t
LEFT JOIN reviewers ON user_id = assigned_id
LEFT JOIN ({{line_results}}) r ON r.analysis_result_id = t.analysis_result_id AND r.rowid = row_id
LEFT JOIN ({{context}}) USING (analysis_id)
WHERE status = 'OPEN'
