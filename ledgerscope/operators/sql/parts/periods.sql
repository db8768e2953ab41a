-- Every listed period, or the calendar year of creation for an analysis that lists none.
SELECT analysis_id, period_no::INT AS period_no, p.period_id, p.start_date, p.end_date
FROM (SELECT analysis_id, generate_subscripts(periods, 1) AS period_no, unnest(periods) AS p
      FROM analyses)
UNION ALL
SELECT analysis_id, 1, 'DEFAULT',
       make_date(year(created_at), 1, 1), make_date(year(created_at), 12, 31)
FROM analyses WHERE coalesce(len(periods), 0) = 0
