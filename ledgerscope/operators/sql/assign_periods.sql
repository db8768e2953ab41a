SELECT rowid, l.analysis_id, effective_date, first(period_id ORDER BY period_no) AS period_id,
       coalesce(min(period_no) = 1, false) AS is_current, count(period_no)::INT AS matches
FROM ({{lines}}) l
LEFT JOIN ({{periods}}) p
  ON p.analysis_id = l.analysis_id AND effective_date BETWEEN start_date AND end_date
GROUP BY ALL
