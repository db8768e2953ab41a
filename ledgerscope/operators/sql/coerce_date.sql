SELECT * REPLACE ({{strict_date:entry_date}} AS entry_date) FROM vendor_entries
