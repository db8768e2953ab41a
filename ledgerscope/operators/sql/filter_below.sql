SELECT * FROM journal_lines WHERE transaction_id < 50000
