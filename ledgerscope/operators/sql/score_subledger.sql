SELECT entry_id, vendor_id, entry_date, amount, analysis_id, large_amount, duplicate_amount,
       weekend, month_end, round_amount, leading_digit, risk
FROM ({{scored_vendor_entries}})
