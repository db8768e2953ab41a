SELECT record_id, source_id, analysis_id, file_name, status, line.* FROM ({{csv_lines}})
