WITH cells AS (
  SELECT analysis_result_id, field, text, {{strict_date:text}} AS day
  FROM revenue_results
  UNPIVOT INCLUDE NULLS (text FOR field IN (invoice_date, due_date, paid_date_local))
), counted AS (
  SELECT *, day IS NULL AND text <> '' AS is_lost,
         count(*) OVER (PARTITION BY analysis_result_id, field, text) AS frequency
  FROM cells
)
SELECT analysis_result_id, field, count(day) AS parsed,
       count(*) FILTER (coalesce(text, '') = '') AS missing, count(*) FILTER (is_lost) AS lost,
       min(day) AS earliest, max(day) AS latest,
       first(text ORDER BY frequency DESC, text) FILTER (is_lost) AS commonest_lost
FROM counted GROUP BY ALL
