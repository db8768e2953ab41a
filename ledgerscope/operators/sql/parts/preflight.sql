-- Each analysis's first run, given the accounts that block it.
SELECT analysis_id,
       CASE WHEN accepted_lines = 0 THEN 'EMPTY'
            WHEN unverified_accounts > 0 THEN 'BLOCKED' ELSE 'COMPLETED' END AS status,
       accepted_lines, all_lines - accepted_lines AS rejected_lines, unverified_accounts,
       CASE WHEN status = 'COMPLETED'
            THEN sha256(to_json(['result', analysis_id, '1', NULL])::VARCHAR)[:24]
       END AS analysis_result_id
FROM (
  SELECT analysis_id,
    (SELECT count(*) FROM ({{lines}}) l WHERE l.analysis_id = a.analysis_id) AS all_lines,
    (SELECT count(*) FROM ({{accepted_lines}}) l WHERE l.analysis_id = a.analysis_id)
      AS accepted_lines,
    (SELECT count(*) FROM {{}} b WHERE b.analysis_id = a.analysis_id) AS unverified_accounts
  FROM analyses a
)
