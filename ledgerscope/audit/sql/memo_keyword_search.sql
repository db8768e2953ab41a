SELECT rowid, analysis_id, transaction_id, list_sort(list_distinct(found)) AS keywords,
       len(found)::INT AS hits, memo
FROM (SELECT *, [lower(word) FOR word IN regexp_extract_all(memo, '[\p{L}\p{Nd}]+')
                 IF lower(word) IN ('error', 'override', 'plug', 'urgent')
                    AND strlen(word) = length(word)] AS found
      FROM ({{lines}}))
WHERE len(found) > 0
