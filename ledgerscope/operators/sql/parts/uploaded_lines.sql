SELECT analysis_id, source_id, line.*
FROM ({{csv_lines}}) WHERE status = 'OK' AND analysis_id IS NOT NULL
