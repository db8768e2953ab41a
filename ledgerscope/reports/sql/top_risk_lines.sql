SELECT analysis_id, r.company_code,
       (row_number() OVER (PARTITION BY analysis_id, r.company_code ORDER BY risk DESC, rowid))::INT
         AS risk_rank,
       rowid, txid, (risk * 0.01)::DECIMAL(12,2) AS risk_percent, account_id, debit, credit,
       entered_by, memo
FROM ({{latest_rows:gl_journal_lines}}) r LEFT JOIN ({{lines}}) USING (analysis_id, rowid)
WHERE risk IS NOT NULL
QUALIFY risk_rank <= 20
