SELECT analysis_id, engagement_id,
       analysis_id IN (SELECT analysis_id FROM ({{first_analyses}})) AS is_first,
       (SELECT count(*) FROM analysis_runs r WHERE r.analysis_id = a.analysis_id) AS runs,
       analysis_result_id, started_at,
       (SELECT arg_max(run_state, run_seq) FROM analysis_runs r WHERE r.analysis_id = a.analysis_id)
         AS newest_state,
       (SELECT count(DISTINCT rowid) FROM journal_lines l
        WHERE l.analysis_id = a.analysis_id AND (loaded_at > started_at OR started_at IS NULL))
         AS unscored_lines
FROM analyses a LEFT JOIN ({{latest_runs}}) USING (analysis_id)
