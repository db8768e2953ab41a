WITH entries AS (
  SELECT analysis_result_id AS scope, rowid, customer_id AS party, invoice_date AS day, amount,
         risk AS service_risk
  FROM ({{dated_revenue}})
)
SELECT scope AS analysis_result_id, rowid, party AS customer_id, day AS invoice_date, amount, risk,
       service_risk
FROM ({{scored_entries:entries}})
