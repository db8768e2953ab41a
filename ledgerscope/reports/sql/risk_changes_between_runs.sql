WITH aged AS (
  SELECT *, dense_rank() OVER (PARTITION BY analysis_id ORDER BY run_seq DESC) AS age
  FROM ({{line_results}}) JOIN analysis_runs USING (analysis_result_id)
  WHERE run_state = 'COMPLETED'
)
SELECT analysis_id, rowid,
       CASE WHEN p.age IS NULL THEN 'ADDED' WHEN c.age IS NULL THEN 'REMOVED'
            WHEN p.risk IS DISTINCT FROM c.risk THEN 'RESCORED' END AS change_type,
       p.risk AS previous_risk, c.risk AS current_risk, c.risk::BIGINT - p.risk AS risk_change,
       coalesce(c.risk >= 3000, false) AND coalesce(p.risk < 3000, true) AS newly_high
FROM (FROM aged WHERE age = 1) c FULL JOIN (FROM aged WHERE age = 2) p USING (analysis_id, rowid)
WHERE change_type IS NOT NULL AND analysis_id IN (SELECT analysis_id FROM aged WHERE age = 2)
