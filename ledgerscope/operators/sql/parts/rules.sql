-- Every routing rule with the user that its email stands for.
SELECT request_id, (position - 1)::INT AS position, entry.company_code, entry.email,
       CASE WHEN users = 1 THEN 'ROUTED' WHEN users > 1 THEN 'SEVERAL_USERS' ELSE 'NO_USER' END
         AS outcome,
       CASE WHEN users = 1 THEN user_id END AS assigned_id
FROM (SELECT request_id, generate_subscripts(assignees, 1) AS position, unnest(assignees) AS entry
      FROM review_requests)
LEFT JOIN (SELECT email, count(*) AS users, min(user_id) AS user_id FROM reviewers GROUP BY email) u
  ON u.email = entry.email
