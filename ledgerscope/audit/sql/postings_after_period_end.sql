SELECT rowid, analysis_id, transaction_id, effective_date, posted_at, end_date AS period_end,
       (posted_at::DATE - end_date)::INT AS days_late, entered_by, amount
FROM ({{lines}}) JOIN ({{periods}}) USING (analysis_id)
WHERE effective_date BETWEEN start_date AND end_date
QUALIFY period_no = min(period_no) OVER (PARTITION BY rowid) AND days_late > 0
