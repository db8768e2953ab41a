WITH cases AS (
  SELECT t.analysis_id, t.status, unnest(['RULES', 'SERVICE']) AS scorer,
         unnest([s.risk, r.risk]) AS risk
  FROM review_tasks t
  JOIN ({{scored_ledger}}) s ON s.rowid = t.row_id
  JOIN result_rows r ON r.rowid = t.row_id AND r.analysis_result_id = t.analysis_result_id
  WHERE t.status IN ('CONFIRMED', 'DISMISSED')
    AND r.logical_name = 'gl_journal_lines' AND r.risk IS NOT NULL
), pairs AS (
  SELECT analysis_id, scorer, avg((sign(c.risk - d.risk) + 1) / 2) AS auc
  FROM cases c JOIN cases d USING (analysis_id, scorer)
  WHERE c.status = 'CONFIRMED' AND d.status = 'DISMISSED' GROUP BY ALL
)
SELECT analysis_id, scorer, count(*) FILTER (status = 'CONFIRMED') AS confirmed,
       count(*) FILTER (status = 'DISMISSED') AS dismissed, any_value(auc) AS auc
FROM cases LEFT JOIN pairs USING (analysis_id, scorer) GROUP BY ALL
