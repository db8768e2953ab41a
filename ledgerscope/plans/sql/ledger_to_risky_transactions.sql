SELECT analysis_id, txid, max(risk) AS risk, min(effective_date) AS effective_date,
       count(*) AS line_count, coalesce(sum(debit), 0) AS total_debit
FROM ({{scored_ledger}}) l
SEMI JOIN analyses USING (analysis_id)
ANTI JOIN ({{unmappable_accounts}}) USING (analysis_id)
GROUP BY ALL HAVING max(l.risk) >= 3000
