SELECT entry_id, analysis_id, vendor_id, entry_date AS date, amount, description, vendor_name,
       tax_ref, bank_account, invoice_no, ledger_rowid, NULL::VARCHAR AS unreadable_fields
FROM vendor_entries
