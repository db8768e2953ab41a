SELECT task_id, organization_link, engagement_link,
       engagement_link || '/analysis-list' AS analysis_list_link,
       engagement_link || '/analysis/' || analysis_result_id AS result_link,
       result_link || '/analyze/risk-overview?' AS risk_overview_link
FROM review_tasks LEFT JOIN ({{context}}) USING (analysis_id)
