SELECT analysis_result_id, rowid, txid, risk, (risk * 0.01)::DECIMAL(12,2) AS risk_percent,
       effective_date, nullif(company_code, '') AS company_code, label,
       engagement_link || '/analysis/' || analysis_result_id AS link
FROM ({{latest_rows:gl_journal_tx}})
JOIN ({{context}}) USING (analysis_id)
SEMI JOIN ({{first_analyses}}) USING (analysis_id)
WHERE risk >= 3000 AND organization_id IS NOT NULL
