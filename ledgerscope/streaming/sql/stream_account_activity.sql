SELECT analysis_id, account_id, date_trunc('month', effective_date)::DATE AS month_start,
       count(*) AS line_count, coalesce(sum(debit), 0) AS total_debit,
       coalesce(sum(credit), 0) AS total_credit, max(loaded_at) AS last_loaded_at
FROM ({{lines}}) WHERE account_id IS NOT NULL AND effective_date IS NOT NULL
GROUP BY ALL
