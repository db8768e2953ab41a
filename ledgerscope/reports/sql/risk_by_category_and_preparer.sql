SELECT ['BOTH', 'CATEGORY', 'PREPARER', 'TOTAL'][grouping(category, entered_by) + 1] AS grain,
       analysis_id, category, entered_by, count(*) AS line_count,
       count(*) FILTER (risk >= 3000) AS high_risk_lines,
       coalesce(sum(amount) FILTER (risk >= 3000), 0) AS high_risk_amount, avg(risk) AS mean_risk
FROM ({{latest_rows:gl_journal_lines}})
JOIN ({{lines}}) USING (analysis_id, rowid)
LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
WHERE risk IS NOT NULL
GROUP BY analysis_id, CUBE (category, entered_by)
