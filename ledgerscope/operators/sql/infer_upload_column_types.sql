WITH cells AS (
  SELECT source_id, header_line, position::INT AS position, headers[position] AS column_name,
         CASE WHEN len(cells) = len(headers) THEN nullif(cells[position], '') END AS cell
  FROM (SELECT *, generate_subscripts(headers, 1) AS position FROM ({{csv_records}}))
)
SELECT source_id, header_line, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count({{strict_date:cell}}) = count(cell) AND min(length(cell)) = 10 THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled,
       inferred_type = 'bigint' AND bool_or(regexp_matches(cell, '^0[0-9]')) AS loses_zeros
FROM cells GROUP BY source_id, header_line, position, column_name
