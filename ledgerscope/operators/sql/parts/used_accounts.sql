SELECT engagement_id, account_id, count(DISTINCT rowid) AS line_count
FROM {{}} JOIN analyses USING (analysis_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
