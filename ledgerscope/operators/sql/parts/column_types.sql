-- The columns of a table in order, with Spark's names for their types.
SELECT column_name AS field, (row_number() OVER ())::INT AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
FROM (DESCRIBE {{}})
