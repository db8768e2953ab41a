WITH entries AS (
  SELECT DISTINCT *, analysis_id AS scope, nullif(vendor_id, '') AS party,
         {{strict_date:entry_date}} AS day
  FROM vendor_entries
  WHERE analysis_id IN (SELECT analysis_id FROM ({{sole_analyses}}) WHERE len(source_types) = 1)
)
SELECT entry_id, analysis_id, party AS vendor_id, day AS date, amount,
       nullif(description, '') AS description, risk
FROM ({{scored_entries:entries}})
