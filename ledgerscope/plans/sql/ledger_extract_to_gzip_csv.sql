SELECT * REPLACE (nullif(company_code, '') AS company_code, nullif(account_id, '') AS account_id,
                  nullif(account_name, '') AS account_name, nullif(journal, '') AS journal,
                  nullif(entered_by, '') AS entered_by, nullif(memo, '') AS memo)
FROM journal_lines WHERE transaction_id < 50000
