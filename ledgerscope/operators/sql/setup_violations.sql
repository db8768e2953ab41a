SELECT *, if(matches = 0, 'NONE', 'SEVERAL') AS problem
FROM (
  SELECT 'ONE_ANALYSIS' AS rule_name, engagement_id AS subject, count(analysis_id) AS matches
  FROM engagements LEFT JOIN analyses USING (engagement_id) GROUP BY ALL
  UNION ALL
  SELECT 'ONE_SOURCE_TYPE', analysis_id, coalesce(len(source_types), 0) FROM analyses
  UNION ALL
  SELECT 'ONE_USER', email, count(user_id)
  FROM (SELECT DISTINCT email FROM ({{rules}}) WHERE email IS NOT NULL)
  LEFT JOIN reviewers USING (email) GROUP BY ALL
)
WHERE matches <> 1
