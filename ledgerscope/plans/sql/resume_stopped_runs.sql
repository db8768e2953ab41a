WITH stopped AS (
  SELECT * FROM analysis_runs
  QUALIFY run_seq = max(run_seq) OVER (PARTITION BY analysis_id) AND run_state <> 'COMPLETED'
), loaded AS (
  SELECT * FROM ({{accepted_lines}}) JOIN stopped USING (analysis_id) WHERE loaded_at <= started_at
)
SELECT analysis_result_id, rowid, txid, risk FROM ({{scored_lines:loaded}})
