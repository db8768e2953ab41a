nullif(regexp_extract({{}}::VARCHAR, '[1-9]'), '')::INT
