SELECT source_id, header_line, missing_fields, ambiguous_fields,
       [headers[i] FOR i IN range(1, len(fields) + 1) IF fields[i] IS NULL] AS extra_headers,
       len(missing_fields) + len(ambiguous_fields) = 0 AS mappable, count(*) AS records
FROM ({{csv_records}}) WHERE header_line IS NOT NULL
GROUP BY ALL
