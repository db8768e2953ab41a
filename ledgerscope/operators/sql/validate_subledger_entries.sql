WITH entries AS (
  SELECT *, {{strict_date:entry_date}} AS day, count(*) AS copies FROM vendor_entries GROUP BY ALL
), judged AS (
  SELECT *, analysis_id IN (SELECT analysis_id FROM analyses) AS known,
         EXISTS (SELECT 1 FROM ({{periods}}) p
                 WHERE p.analysis_id = e.analysis_id
                   AND day BETWEEN start_date AND end_date) AS held
  FROM entries e
)
SELECT entry_id, analysis_id, entry_date, copies,
       [p FOR p IN [if(day IS NULL, 'BAD_DATE', NULL),
                    if(amount IS NULL, 'NO_AMOUNT', NULL),
                    if(coalesce(trim(vendor_id, ' '), '') = '', 'NO_VENDOR', NULL),
                    if(day IS NOT NULL AND known AND NOT held, 'OUTSIDE_PERIODS', NULL),
                    if(copies > 1, 'REPEATED', NULL),
                    if(NOT known, 'UNKNOWN_ANALYSIS', NULL)] IF p IS NOT NULL] AS problems
FROM judged WHERE len(problems) > 0
