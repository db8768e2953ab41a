WITH batch AS ({{uploaded_lines}})
SELECT * FROM journal_lines ANTI JOIN batch USING (source_id)
UNION ALL BY NAME
SELECT * FROM batch
