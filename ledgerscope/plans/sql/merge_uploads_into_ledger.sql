WITH changes AS (
  SELECT * FROM ({{json_lines}}) WHERE analysis_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY analysis_id, rowid
                             ORDER BY sent_at DESC, record_id DESC) = 1
)
SELECT analysis_id, rowid, 'KEPT' AS action, source_id, transaction_id, effective_date,
       company_code, account_id, debit, credit, memo
FROM ({{lines}}) ANTI JOIN changes USING (analysis_id, rowid)
UNION ALL
SELECT analysis_id, rowid,
       if(EXISTS (SELECT 1 FROM journal_lines l
                  WHERE l.analysis_id = c.analysis_id AND l.rowid = c.rowid),
          'UPDATED', 'INSERTED'),
       source_id, transaction_id, effective_date, company_code, account_id, debit, credit, memo
FROM changes c
