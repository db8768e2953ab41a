SELECT analysis_result_id, table_type, logical_name, analysis_id, run_state,
       count(*) AS row_count, min(risk) AS min_risk, max(risk) AS max_risk
FROM (SELECT analysis_result_id, 'LEDGER' AS table_type, logical_name, risk FROM result_rows
      UNION ALL
      SELECT analysis_result_id, 'SUBLEDGER', 'revenue_entries', risk FROM revenue_results)
LEFT JOIN analysis_runs USING (analysis_result_id)
GROUP BY ALL
