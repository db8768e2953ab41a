CASE WHEN json_type(doc, '$.{{}}') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc ->> '$.{{}}' AS BIGINT) END
