SELECT analysis_id, category, count(*) AS line_count, sum(net) AS net_amount
FROM ({{lines}}) LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
GROUP BY ALL
