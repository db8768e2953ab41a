-- Those of the given accepted lines whose analysis uses only verified accounts.
SELECT * FROM {{}} ANTI JOIN (
  SELECT analysis_id FROM {{}} LEFT JOIN ({{analysis_chart}}) USING (analysis_id, account_id)
  WHERE verified IS NOT TRUE
) USING (analysis_id)
