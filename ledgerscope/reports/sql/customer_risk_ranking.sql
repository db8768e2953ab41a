WITH customers AS (
  SELECT analysis_id, customer_id, count(*) AS entries, coalesce(sum(amount), 0) AS net_amount,
         coalesce(sum(abs(amount)) FILTER (risk >= 3000), 0) AS high_risk_amount,
         max(risk) AS max_risk
  FROM revenue_results JOIN ({{latest_runs}}) USING (analysis_result_id)
  WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER by_amount AS risk_rank,
       (sum(high_risk_amount) OVER by_amount)::DOUBLE
         / nullif(sum(high_risk_amount) OVER (PARTITION BY analysis_id), 0)::DOUBLE
         AS cumulative_share
FROM customers
WINDOW by_amount AS (PARTITION BY analysis_id ORDER BY high_risk_amount DESC)
