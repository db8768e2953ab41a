WITH entries AS (
  SELECT DISTINCT *, upper(regexp_replace(invoice_no, '[^A-Za-z0-9]', '', 'g')) AS invoice_key,
         {{strict_date:entry_date}} AS day
  FROM vendor_entries
)
SELECT entry_id, analysis_id, vendor_id, invoice_key, amount,
       first_value(entry_id) OVER twins AS original_entry_id,
       (day - first_value(day) OVER twins)::INT AS days_apart
FROM entries WHERE vendor_id IS NOT NULL AND amount IS NOT NULL AND invoice_key <> ''
WINDOW twins AS (PARTITION BY analysis_id, vendor_id, invoice_key, amount ORDER BY entry_id)
QUALIFY entry_id > original_entry_id
