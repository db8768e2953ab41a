SELECT analysis_id, risk_floor, count(*) FILTER (risk >= risk_floor) AS lines_kept,
       count(DISTINCT txid) FILTER (risk >= risk_floor) AS transactions_kept,
       coalesce(sum(amount) FILTER (risk >= risk_floor), 0) AS amount_kept,
       lines_kept / count(*) AS share_kept
FROM (SELECT analysis_id, txid, risk, amount, unnest(range(0, 10001, 500))::INT AS risk_floor
      FROM ({{latest_rows:gl_journal_lines}}) LEFT JOIN ({{lines}}) USING (analysis_id, rowid))
GROUP BY analysis_id, risk_floor
