WITH ranked AS (
  SELECT analysis_result_id, logical_name, risk, count(*) OVER result AS scored_rows,
         row_number() OVER (result ORDER BY risk) AS place,
         count(*) OVER (result ORDER BY risk DESC) AS rows_kept
  FROM result_rows WHERE risk IS NOT NULL
  WINDOW result AS (PARTITION BY analysis_result_id, logical_name)
)
SELECT analysis_result_id, logical_name, top_percent, scored_rows, risk AS risk_floor, rows_kept
FROM (SELECT *, unnest([1, 5, 10]) AS top_percent FROM ranked)
WHERE place = (scored_rows * (100 - top_percent) + 99) // 100
