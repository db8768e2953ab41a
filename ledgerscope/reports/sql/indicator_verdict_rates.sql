WITH verdicts AS (
  SELECT analysis_id, row_id AS rowid, max((status = 'CONFIRMED')::INT) AS confirmed
  FROM review_tasks WHERE status IN ('CONFIRMED', 'DISMISSED') GROUP BY ALL
), reviewed AS (
  SELECT * FROM ({{scored_ledger}}) JOIN verdicts USING (analysis_id, rowid)
)
SELECT indicator, count(*) FILTER (tripped) AS reviewed_lines,
       count(*) FILTER (tripped AND confirmed = 1) AS confirmed_lines,
       confirmed_lines / nullif(reviewed_lines, 0) AS confirmed_share,
       confirmed_share / nullif(avg(confirmed), 0) AS lift
FROM reviewed
UNPIVOT (tripped FOR indicator IN (large_amount, unbalanced, rare_account, duplicate_amount,
                                   weekend, month_end, round_amount, leading_digit))
GROUP BY indicator
