SELECT analysis_result_id, run_seq, analysis_id, run_state, started_at,
       count(r.rowid) AS stored_rows
FROM ({{latest_runs}}) LEFT JOIN result_rows r USING (analysis_result_id)
GROUP BY ALL
