SELECT * FROM vendor_entries
