WITH blocking AS (
  SELECT DISTINCT analysis_id, account_id
  FROM ({{accepted_lines}}) LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
  WHERE verified IS NOT TRUE
), scores AS (
  SELECT analysis_id, 'COMPLETED' AS status, count(DISTINCT txid) AS transactions,
         sum(risk)::BIGINT AS total_risk
  FROM ({{scored_ledger}}) GROUP BY ALL
)
SELECT * EXCLUDE (analysis_result_id), analysis_result_id
FROM ({{preflight:blocking}}) LEFT JOIN scores USING (analysis_id, status)
WHERE analysis_id IN (SELECT analysis_id FROM analyses WHERE analysis_type = 'GENERAL_LEDGER')
