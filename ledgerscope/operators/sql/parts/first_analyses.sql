SELECT * FROM analyses
QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY created_at, analysis_id) = 1
