WITH entries AS (
  SELECT DISTINCT *, analysis_id AS scope, vendor_id AS party, {{strict_date:entry_date}} AS day
  FROM vendor_entries
)
{{scored_entries:entries}}
