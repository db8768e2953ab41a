SELECT request_id, host, analysis_result_id, analysis_id, run_state, count(rowid) AS stored_lines
FROM ({{requests}})
LEFT JOIN analysis_runs USING (analysis_result_id)
LEFT JOIN ({{line_results}}) USING (analysis_result_id)
GROUP BY ALL
