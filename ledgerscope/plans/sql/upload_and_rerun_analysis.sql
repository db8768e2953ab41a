WITH changes AS (
  SELECT * FROM ({{valid_uploads}}) WHERE analysis_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY analysis_id, rowid
                             ORDER BY sent_at DESC, record_id DESC) = 1
), stored AS ({{accepted_lines}}), merged AS (
  SELECT *, 'KEPT' AS action FROM stored ANTI JOIN changes USING (analysis_id, rowid)
  UNION ALL BY NAME
  SELECT *, if(EXISTS (SELECT 1 FROM journal_lines l
                       WHERE l.analysis_id = c.analysis_id AND l.rowid = c.rowid),
               'UPDATED', 'INSERTED') AS action
  FROM changes c
), first_run AS ({{runnable_lines:stored}}), rerun AS ({{runnable_lines:merged}})
SELECT analysis_id, rowid, a.action, a.source_id, a.txid, b.risk AS previous_risk, a.risk
FROM ({{scored_lines:rerun}}) a LEFT JOIN ({{scored_lines:first_run}}) b USING (analysis_id, rowid)
WHERE analysis_id IN (SELECT analysis_id FROM changes)
