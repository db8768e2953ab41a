WITH centred AS (
  SELECT rowid, analysis_id, account_id, amount,
         quantile_disc(amount, 0.5) OVER account AS median_amount
  FROM ({{lines}}) WHERE amount > 0 AND account_id IS NOT NULL
  WINDOW account AS (PARTITION BY analysis_id, account_id)
  QUALIFY count(*) OVER account >= 10
)
SELECT *, quantile_disc(abs(amount - median_amount), 0.5)
            OVER (PARTITION BY analysis_id, account_id) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND amount - median_amount > 20 * median_deviation
