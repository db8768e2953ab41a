WITH uploaded AS ({{uploaded_lines}})
SELECT * FROM ({{source_checks:uploaded}})
