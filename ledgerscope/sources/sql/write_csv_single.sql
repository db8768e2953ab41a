SELECT analysis_id, account_id, count(*) AS line_count, coalesce(sum(debit), 0) AS total_debit,
       coalesce(sum(credit), 0) AS total_credit
FROM ({{lines}}) GROUP BY ALL
