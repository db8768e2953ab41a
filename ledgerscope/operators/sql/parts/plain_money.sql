CASE WHEN {{}} IS NULL THEN 0
     WHEN regexp_full_match({{}}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
          AND NOT regexp_matches({{}}, '\...0*[1-9]')
     THEN try_cast({{}} AS DECIMAL(18,2)) END
