WITH flags AS (
  SELECT analysis_id, rowid,
         amount * count(*) OVER account > 3 * sum(amount) OVER account AS large_amount,
         sum(net) OVER (PARTITION BY analysis_id, transaction_id) <> 0 AS unbalanced,
         journal IS NOT DISTINCT FROM 'MANUAL' AS manual,
         coalesce(hour(posted_at) NOT BETWEEN 6 AND 21, false) AS night
  FROM ({{accepted_lines}})
  WINDOW account AS (PARTITION BY analysis_id, account_id)
)
SELECT analysis_id, rowid,
       10000 * (30 * large_amount::INT + 20 * unbalanced::INT + 15 * manual::INT + 10 * night::INT)
         // 75 AS risk,
       [name FOR name IN [if(large_amount, 'large_amount', NULL), if(manual, 'manual', NULL),
                          if(night, 'night', NULL), if(unbalanced, 'unbalanced', NULL)]
        IF name IS NOT NULL] AS indicators
FROM flags
