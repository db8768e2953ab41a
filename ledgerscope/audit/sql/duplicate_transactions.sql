WITH transactions AS (
  SELECT analysis_id, transaction_id, count(*) AS line_count,
         coalesce(sum(debit), 0) AS total_debit,
         list_sort(list({'day': effective_date, 'account': account_id, 'net': net})) AS content
  FROM ({{accepted_lines}}) GROUP BY ALL
)
SELECT analysis_id, transaction_id, min(transaction_id) OVER twins AS original_id,
       count(*) OVER twins AS copies, line_count, total_debit
FROM transactions
WINDOW twins AS (PARTITION BY analysis_id, content)
QUALIFY transaction_id > original_id
