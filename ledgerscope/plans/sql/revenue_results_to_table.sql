SELECT * REPLACE (nullif(customer_id, '') AS customer_id, nullif(last_update, '') AS last_update,
                  nullif(description, '') AS description)
FROM ({{dated_revenue}})
WHERE risk >= 0 AND analysis_result_id IN (
  SELECT analysis_result_id FROM ({{latest_runs}}) JOIN ({{sole_analyses}}) USING (analysis_id)
)
