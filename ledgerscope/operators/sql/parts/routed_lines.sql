-- Each request's risky lines with the outcome of routing them.
SELECT l.*, request_id, email, coalesce(outcome, 'NO_RULE') AS outcome, assigned_id
FROM ({{line_results}}) l
JOIN ({{requests}}) USING (analysis_result_id)
LEFT JOIN ({{first_rules}}) USING (request_id, company_code)
WHERE risk >= 1500
