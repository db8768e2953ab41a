WITH risky AS (
  SELECT analysis_id, company_code, row_id, risk, count(task_id) > 0 AS has_task,
         bool_or(status IN ('CONFIRMED', 'DISMISSED')) AS has_verdict,
         bool_or(status = 'CONFIRMED') AS is_confirmed
  FROM (SELECT *, rowid AS row_id, txid AS transaction_id FROM ({{latest_rows:gl_journal_lines}}))
  LEFT JOIN review_tasks USING (analysis_id, analysis_result_id, transaction_id, row_id)
  WHERE risk >= 1500 GROUP BY ALL
)
SELECT analysis_id, company_code, count(*) AS risky_lines, count(*) FILTER (has_task) AS with_task,
       count(*) FILTER (has_verdict) AS reviewed, count(*) FILTER (is_confirmed) AS confirmed,
       reviewed / risky_lines AS reviewed_share,
       max(risk) FILTER (NOT has_task) AS top_untasked_risk
FROM risky GROUP BY analysis_id, company_code
