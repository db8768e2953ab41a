CASE WHEN coalesce(json_type(doc, '$.{{}}'), 'NULL') = 'NULL' THEN 0
     WHEN json_type(doc, '$.{{}}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND try_cast(doc ->> '$.{{}}' AS DECIMAL(38,20))
              = try_cast(doc ->> '$.{{}}' AS DECIMAL(18,2))
     THEN try_cast(doc ->> '$.{{}}' AS DECIMAL(18,2)) END
