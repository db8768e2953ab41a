SELECT task_id, analysis_id, analysis_result_id, c.engagement_id, organization_id, label
FROM review_tasks LEFT JOIN ({{context}}) c USING (analysis_id)
