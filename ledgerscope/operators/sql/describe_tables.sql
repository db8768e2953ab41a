SELECT * FROM ({{result_tables}}) SEMI JOIN ({{latest_runs}}) USING (analysis_result_id)
