WITH blocking AS ({{unmappable_accounts}})
SELECT * FROM ({{preflight:blocking}})
WHERE analysis_id IN (
  SELECT analysis_id
  FROM journal_lines LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
  WHERE account_id IS NOT NULL AND verified IS NOT TRUE
)
