SELECT analysis_id, transaction_id, first_loaded_at, max(loaded_at) AS last_loaded_at,
       sum(net) FILTER (loaded_at = first_loaded_at) AS first_difference,
       sum(net) AS final_difference, count(*) AS line_count,
       if(final_difference = 0, 'SETTLED', 'UNBALANCED') AS status
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY analysis_id, transaction_id) AS first_loaded_at
      FROM ({{lines}}) WHERE transaction_id IS NOT NULL)
GROUP BY analysis_id, transaction_id, first_loaded_at
HAVING first_difference <> 0 OR final_difference <> 0
