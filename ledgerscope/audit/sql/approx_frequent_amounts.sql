SELECT analysis_id, amount, count(*) AS estimated_lines,
       (sum(count(*)) OVER (PARTITION BY analysis_id))::BIGINT AS total_lines
FROM ({{lines}}) WHERE amount > 0
GROUP BY analysis_id, amount
QUALIFY estimated_lines > 1 AND 200 * estimated_lines >= total_lines
