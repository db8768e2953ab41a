SELECT * FROM analysis_runs WHERE run_state = 'COMPLETED'
QUALIFY run_seq = max(run_seq) OVER (PARTITION BY analysis_id)
