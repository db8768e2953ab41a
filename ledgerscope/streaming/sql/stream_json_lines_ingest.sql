SELECT DISTINCT * EXCLUDE (record_text) FROM ({{json_lines}})
