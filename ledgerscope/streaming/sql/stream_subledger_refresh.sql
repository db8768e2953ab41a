SELECT entry_id, analysis_id, vendor_id, day AS date, amount, risk
FROM ({{scored_vendor_entries}}) WHERE risk >= 3000
