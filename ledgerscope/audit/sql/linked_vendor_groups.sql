WITH RECURSIVE entries AS (
  SELECT DISTINCT * FROM vendor_entries WHERE vendor_id IS NOT NULL
), details AS (
  SELECT analysis_id, vendor_id, 'bank' AS kind, bank_account AS detail FROM entries
  UNION SELECT analysis_id, vendor_id, 'tax', tax_ref FROM entries
), links AS (
  SELECT DISTINCT analysis_id, a.vendor_id AS reached, b.vendor_id AS neighbour
  FROM details a JOIN details b USING (analysis_id, kind, detail) WHERE trim(detail, ' ') <> ''
), reaches AS (
  SELECT analysis_id, vendor_id, vendor_id AS reached FROM entries
  UNION
  SELECT analysis_id, vendor_id, neighbour FROM reaches JOIN links USING (analysis_id, reached)
)
SELECT analysis_id, vendor_id, group_id, count(*) OVER linked AS group_size, vendor_amount,
       sum(vendor_amount) OVER linked AS group_amount
FROM (SELECT analysis_id, vendor_id, min(reached) AS group_id FROM reaches GROUP BY ALL)
JOIN (SELECT analysis_id, vendor_id, coalesce(sum(amount), 0) AS vendor_amount
      FROM entries GROUP BY ALL) USING (analysis_id, vendor_id)
WINDOW linked AS (PARTITION BY analysis_id, group_id)
