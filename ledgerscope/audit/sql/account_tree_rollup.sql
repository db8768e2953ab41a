WITH RECURSIVE reaches AS (
  SELECT engagement_id, account_id, account_id AS heading, false AS moved FROM account_chart
  UNION
  SELECT r.engagement_id, r.account_id, c.parent_account_id, true
  FROM reaches r
  JOIN account_chart c ON c.engagement_id = r.engagement_id AND c.account_id = r.heading
  JOIN account_chart p ON p.engagement_id = r.engagement_id AND p.account_id = c.parent_account_id
), covered AS (
  SELECT engagement_id, account_id, heading, bool_or(moved AND account_id = heading) AS on_cycle
  FROM reaches GROUP BY ALL
)
SELECT analysis_id, heading AS account_id, count(DISTINCT covered.account_id) AS covered_accounts,
       bool_or(on_cycle) AS in_cycle, count(rowid) AS line_count,
       coalesce(sum(debit), 0) AS total_debit, coalesce(sum(credit), 0) AS total_credit
FROM covered
JOIN analyses USING (engagement_id)
LEFT JOIN ({{lines}}) USING (analysis_id, account_id)
WHERE analysis_id IN (SELECT analysis_id FROM journal_lines)
GROUP BY analysis_id, heading
