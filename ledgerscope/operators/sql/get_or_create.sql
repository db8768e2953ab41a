SELECT *, false AS created FROM account_chart
UNION ALL BY NAME
SELECT engagement_id, account_id, true AS created
FROM ({{used_accounts:journal_lines}}) ANTI JOIN account_chart USING (engagement_id, account_id)
