-- The accepted accounts of known analyses that no categorised chart code starts.
SELECT analysis_id, account_id
FROM (SELECT DISTINCT analysis_id, account_id FROM ({{accepted_lines}})) l
JOIN analyses a USING (analysis_id)
WHERE NOT EXISTS (SELECT 1 FROM account_chart c
                  WHERE c.engagement_id = a.engagement_id AND c.category IS NOT NULL
                    AND starts_with(l.account_id, c.account_id))
