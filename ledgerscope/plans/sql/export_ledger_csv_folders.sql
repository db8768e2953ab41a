SELECT analysis_id, count(*) AS row_count, count(DISTINCT rowid) AS distinct_lines,
       coalesce(sum(debit), 0) AS total_debit, coalesce(sum(credit), 0) AS total_credit,
       count(DISTINCT account_id) AS accounts, count(DISTINCT company_code) AS company_codes,
       count(*) - count(memo) AS null_memos, count(*) FILTER (memo = '') AS empty_memos,
       coalesce(sum(strlen(memo)), 0)::BIGINT AS memo_bytes
FROM journal_lines GROUP BY ALL
