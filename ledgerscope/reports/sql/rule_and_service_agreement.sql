WITH cells AS (
  SELECT analysis_id, {{risk_band:service.risk}} AS service_band,
         {{risk_band:rules.risk}} AS rule_band, count(*) AS line_count
  FROM ({{scored_ledger}}) rules
  JOIN ({{latest_rows:gl_journal_lines}}) service USING (analysis_id, rowid)
  WHERE service.risk IS NOT NULL GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY analysis_id, service_band)
            AS share_of_service_band
FROM cells
