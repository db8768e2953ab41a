WITH accounts AS (
  SELECT engagement_id, account_id FROM account_chart
  UNION SELECT engagement_id, account_id FROM ({{used_accounts:journal_lines}})
)
SELECT engagement_id, account_id, s.category, s.category IS NOT NULL AS verified,
       CASE WHEN c.account_id IS NULL THEN 'INSERTED'
            WHEN s.category IS NOT DISTINCT FROM c.category
                 AND (s.category IS NOT NULL) = coalesce(c.verified, false) THEN 'UNCHANGED'
            ELSE 'UPDATED' END AS action
FROM ({{suggestions:accounts}}) s LEFT JOIN account_chart c USING (engagement_id, account_id)
