SELECT analysis_id, period_no, account_id, start_date, end_date,
       coalesce(sum(net) FILTER (effective_date < start_date), 0) AS opening_balance,
       coalesce(sum(debit) FILTER (effective_date >= start_date), 0) AS total_debit,
       coalesce(sum(credit) FILTER (effective_date >= start_date), 0) AS total_credit,
       sum(net) AS closing_balance
FROM ({{lines}}) JOIN ({{periods}}) USING (analysis_id)
WHERE account_id IS NOT NULL AND start_date <= end_date AND effective_date <= end_date
GROUP BY ALL
