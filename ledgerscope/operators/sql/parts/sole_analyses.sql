SELECT * FROM analyses QUALIFY count(*) OVER (PARTITION BY engagement_id) = 1
