SELECT CASE grouping(company_code, month_start) WHEN 0 THEN 'MONTH' WHEN 1 THEN 'COMPANY'
            ELSE 'ANALYSIS' END AS grain,
       analysis_id, company_code, month_start, count(*) AS transactions,
       count(*) FILTER (risk < 1500) AS low_risk,
       count(*) FILTER (risk BETWEEN 1500 AND 2999) AS medium_risk,
       count(*) FILTER (risk >= 3000) AS high_risk, count(*) - count(risk) AS unscored,
       avg(risk) / 100 AS mean_risk_percent
FROM (SELECT *, date_trunc('month', effective_date)::DATE AS month_start
      FROM ({{latest_rows:gl_journal_tx}}))
GROUP BY analysis_id, ROLLUP (company_code, month_start)
