WITH blocked AS (
  SELECT analysis_id
  FROM ({{accepted_lines}}) LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
  WHERE verified IS NOT TRUE
), all_lines AS (
  SELECT * FROM ({{accepted_lines}})
  SEMI JOIN ({{first_analyses}}) USING (analysis_id) ANTI JOIN blocked USING (analysis_id)
), stored_lines AS (
  SELECT * FROM all_lines l
  WHERE loaded_at < (SELECT max(loaded_at) FROM journal_lines j WHERE j.analysis_id = l.analysis_id)
)
SELECT a.analysis_id, rowid, a.source_id, s.risk AS previous_risk, a.risk
FROM ({{scored_lines:all_lines}}) a LEFT JOIN ({{scored_lines:stored_lines}}) s USING (rowid)
