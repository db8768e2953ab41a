WITH names AS (
  SELECT analysis_id, vendor_id,
         lower(regexp_replace(arg_max(vendor_name, entry_id), '[^A-Za-z0-9]', '', 'g')) AS name
  FROM vendor_entries WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL GROUP BY ALL
), sets AS (
  SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS trigrams
  FROM names WHERE length(name) >= 3
), pairs AS (
  SELECT analysis_id, a.vendor_id AS vendor_a, b.vendor_id AS vendor_b,
         len(list_intersect(a.trigrams, b.trigrams)) AS shared,
         len(a.trigrams) + len(b.trigrams) - shared AS together
  FROM sets a JOIN sets b USING (analysis_id) WHERE a.vendor_id < b.vendor_id
)
SELECT analysis_id, vendor_a, vendor_b, shared / together AS similarity
FROM pairs WHERE 10 * shared >= 7 * together
