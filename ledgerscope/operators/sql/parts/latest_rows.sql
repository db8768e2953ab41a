SELECT analysis_id, r.* EXCLUDE (logical_name)
FROM result_rows r JOIN ({{latest_runs}}) USING (analysis_result_id)
WHERE logical_name = '{{}}'
