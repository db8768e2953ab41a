SELECT rowid, analysis_id, account_id, chart_name, parent_account_id, category,
       coalesce(verified, false) AS verified, net AS net_amount
FROM ({{lines}}) LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
