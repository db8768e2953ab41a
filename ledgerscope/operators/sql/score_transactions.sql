SELECT analysis_id, txid, max(risk) AS risk, (max(l.risk) * 0.01)::DECIMAL(12,2) AS risk_percent,
       first(rowid ORDER BY l.risk DESC, rowid) AS riskiest_rowid,
       min(effective_date) AS effective_date, count(*) AS line_count,
       coalesce(sum(debit), 0) AS total_debit, coalesce(sum(credit), 0) AS total_credit
FROM ({{scored_ledger}}) l GROUP BY ALL
