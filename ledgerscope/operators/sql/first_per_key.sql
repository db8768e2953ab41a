SELECT * FROM vendor_entries
QUALIFY row_number() OVER (PARTITION BY analysis_id, vendor_id ORDER BY entry_id) = 1
