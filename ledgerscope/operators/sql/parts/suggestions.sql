-- The given accounts with the longest categorised chart code that each starts with.
SELECT a.engagement_id, a.account_id, c.account_id AS matched_account_id, c.category,
       CASE WHEN c.account_id IS NULL THEN 'NONE'
            WHEN c.account_id = a.account_id THEN 'CHART' ELSE 'SUGGESTED' END AS origin,
       coalesce(c.account_id = a.account_id AND c.verified, false) AS verified
FROM {{}} a
LEFT JOIN account_chart c ON c.engagement_id = a.engagement_id AND c.category IS NOT NULL
                         AND starts_with(a.account_id, c.account_id)
QUALIFY row_number() OVER (PARTITION BY a.engagement_id, a.account_id
                           ORDER BY length(c.account_id) DESC) = 1
