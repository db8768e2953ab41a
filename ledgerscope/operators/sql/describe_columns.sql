WITH nulls AS (SELECT COLUMNS(*) IS NULL FROM journal_lines)
SELECT field, position, data_type, false AS filter_only, field = 'memo' AS keyword_search,
       count(is_null) AS row_count, count(*) FILTER (is_null) AS null_count
FROM ({{column_types:journal_lines}})
LEFT JOIN (UNPIVOT nulls ON COLUMNS(*) INTO NAME field VALUE is_null) USING (field)
GROUP BY ALL
