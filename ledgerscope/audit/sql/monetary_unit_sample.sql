WITH running AS (
  SELECT analysis_id, rowid, transaction_id, amount,
         sum(amount) OVER (PARTITION BY analysis_id ORDER BY rowid) AS cumulative_amount,
         sum(amount) OVER (PARTITION BY analysis_id) AS whole
  FROM ({{lines}}) WHERE amount > 0
)
SELECT * EXCLUDE (whole),
       len([k FOR k IN range(1, 101)
            IF (2 * k - 1) * whole > 200 * (cumulative_amount - amount)
               AND (2 * k - 1) * whole <= 200 * cumulative_amount])::INT AS hits
FROM running WHERE hits > 0
