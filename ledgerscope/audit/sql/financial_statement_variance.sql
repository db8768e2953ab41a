SELECT analysis_id, company_code, category,
       coalesce(sum(net) FILTER (period_no = 1), 0) AS current_amount,
       coalesce(sum(net) FILTER (period_no = 2), 0) AS prior_amount,
       current_amount - prior_amount AS change_amount,
       change_amount::DOUBLE / nullif(abs(prior_amount), 0)::DOUBLE AS change_ratio
FROM ({{lines}})
JOIN ({{periods}}) USING (analysis_id)
LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
WHERE period_no <= 2 AND effective_date BETWEEN start_date AND end_date
  AND analysis_id IN (SELECT analysis_id FROM analyses WHERE len(periods) >= 2)
GROUP BY analysis_id, company_code, category
