SELECT analysis_id, rowid, analysis_result_id, txid, risk, max(risk) OVER line AS peak_risk
FROM ({{line_results}}) JOIN analysis_runs USING (analysis_result_id)
WHERE run_state = 'COMPLETED'
WINDOW line AS (PARTITION BY analysis_id, rowid)
QUALIFY run_seq = max(run_seq) OVER line
