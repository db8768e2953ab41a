WITH found AS ({{latest_rows:gl_journal_lines}}), expected AS (
  SELECT * FROM ({{lines}}) JOIN ({{latest_runs}}) USING (analysis_id)
  WHERE loaded_at <= started_at AND analysis_id IN (SELECT analysis_id FROM found)
)
SELECT analysis_id, rowid, analysis_result_id,
       CASE WHEN f.rowid IS NULL THEN 'NOT_SCORED' WHEN e.rowid IS NULL THEN 'NOT_IN_LEDGER'
            WHEN txid IS DISTINCT FROM transaction_id
                 OR f.effective_date IS DISTINCT FROM e.effective_date
                 OR f.company_code IS DISTINCT FROM e.company_code THEN 'DIFFERENT' END AS problem,
       risk, source_id
FROM found f FULL JOIN expected e USING (analysis_id, rowid, analysis_result_id)
WHERE problem IS NOT NULL
