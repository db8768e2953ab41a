WITH nets AS (
  SELECT analysis_id, transaction_id, account_id, sum(net) AS net
  FROM ({{lines}}) WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL GROUP BY ALL
), balanced AS (
  SELECT analysis_id, transaction_id, sum(net) FILTER (net > 0) AS moved
  FROM nets GROUP BY ALL HAVING sum(net) = 0
)
SELECT analysis_id, s.account_id AS credit_account, r.account_id AS debit_account,
       count(*) AS transactions, sum(-s.net::DOUBLE * r.net::DOUBLE / moved::DOUBLE) AS flow_amount
FROM balanced
JOIN nets s USING (analysis_id, transaction_id) JOIN nets r USING (analysis_id, transaction_id)
WHERE s.net < 0 AND r.net > 0
GROUP BY ALL
