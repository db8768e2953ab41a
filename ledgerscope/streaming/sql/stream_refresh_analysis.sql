SELECT analysis_id, txid, max(risk) AS risk, min(effective_date) AS effective_date,
       count(*) AS line_count
FROM ({{scored_ledger}}) GROUP BY ALL
