WITH used AS ({{used_accounts:journal_lines}})
SELECT * FROM ({{suggestions:used}}) JOIN used USING (engagement_id, account_id)
