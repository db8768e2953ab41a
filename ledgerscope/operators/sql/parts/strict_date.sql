CASE WHEN regexp_full_match({{}}, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND {{}} NOT LIKE '0000%'
     THEN try_strptime({{}}, '%Y-%m-%d')::DATE END
