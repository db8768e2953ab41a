SELECT * FROM ({{lines}})
WHERE transaction_id IS NOT NULL AND effective_date IS NOT NULL AND account_id IS NOT NULL
