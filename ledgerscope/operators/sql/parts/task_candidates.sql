SELECT sha256(to_json(['task', analysis_id, analysis_result_id, txid::VARCHAR, rowid::VARCHAR])
              ::VARCHAR)[:24] AS task_id,
       engagement_id, analysis_id, analysis_result_id, txid AS transaction_id, rowid AS row_id,
       'ENTRY' AS task_type, 'OPEN' AS status, ['Audit Area 1'] AS audit_areas, assigned_id
FROM ({{routed_lines}})
JOIN analysis_runs USING (analysis_result_id)
LEFT JOIN analyses USING (analysis_id)
WHERE outcome = 'ROUTED'
