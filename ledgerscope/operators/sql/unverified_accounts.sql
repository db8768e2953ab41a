SELECT analysis_id, account_id,
       CASE WHEN verified IS NULL THEN 'NOT_IN_CHART'
            WHEN category IS NULL THEN 'NO_CATEGORY' ELSE 'NOT_VERIFIED' END AS reason,
       count(*) AS line_count, sum(amount) AS gross_amount, min(loaded_at) AS first_loaded_at
FROM ({{lines}}) LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
WHERE account_id IS NOT NULL AND verified IS NOT TRUE
GROUP BY ALL
