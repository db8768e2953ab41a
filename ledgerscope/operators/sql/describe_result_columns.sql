WITH ledger AS (
  SELECT logical_name, COLUMNS(* EXCLUDE (analysis_result_id, logical_name)) IS NULL
  FROM result_rows
), revenue AS (
  SELECT COLUMNS(* EXCLUDE (analysis_result_id)) IS NULL FROM revenue_results
), cells AS (
  SELECT 'LEDGER' AS table_type, logical_name, field, position - 2 AS position, data_type, is_null
  FROM (UNPIVOT ledger ON COLUMNS(* EXCLUDE (logical_name)) INTO NAME field VALUE is_null)
  JOIN ({{column_types:result_rows}}) USING (field)
  UNION ALL
  SELECT 'SUBLEDGER', 'revenue_entries', field, position - 1, data_type, is_null
  FROM (UNPIVOT revenue ON COLUMNS(*) INTO NAME field VALUE is_null)
  RIGHT JOIN ({{column_types:revenue_results}}) USING (field)
  WHERE field <> 'analysis_result_id'
)
SELECT table_type, logical_name, field, position, data_type, field = 'last_update' AS filter_only,
       field = 'description' AS keyword_search, count(is_null) AS row_count,
       count(*) FILTER (is_null) AS null_count
FROM cells GROUP BY ALL
