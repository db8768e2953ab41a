-- The seven integrity checks on each source of the given ledger rows.
WITH counted AS (
  SELECT rowid, analysis_id, source_id, transaction_id, effective_date, account_id, debit, credit,
         count(*) AS copies
  FROM {{}} GROUP BY ALL
), judged AS (
  SELECT l.*, coalesce(c.verified, false) AS verified,
         sum(coalesce(debit, 0)::DECIMAL(38,2) - coalesce(credit, 0))
           OVER (PARTITION BY analysis_id, transaction_id) <> 0 AS unbalanced,
         EXISTS (SELECT 1 FROM ({{periods}}) p
                 WHERE p.analysis_id = l.analysis_id
                   AND l.effective_date BETWEEN start_date AND end_date) AS in_period
  FROM counted l LEFT JOIN ({{analysis_chart}}) c USING (analysis_id, account_id)
), failures AS (
  SELECT analysis_id, source_id,
         sum(copies - 1)::BIGINT AS REPEATED_ROW,
         count(*) FILTER (transaction_id IS NULL) AS NO_TRANSACTION,
         count(*) FILTER (effective_date IS NULL) AS NO_DATE,
         count(*) FILTER (account_id IS NULL) AS NO_ACCOUNT,
         count(account_id) FILTER (NOT verified) AS UNVERIFIED_ACCOUNT,
         count(transaction_id) FILTER (unbalanced) AS UNBALANCED,
         count(effective_date) FILTER (NOT in_period) AS OUTSIDE_PERIODS
  FROM judged GROUP BY ALL
)
SELECT analysis_id, source_id, check_name,
       CASE WHEN check_name = 'UNVERIFIED_ACCOUNT' THEN 'BLOCK'
            WHEN starts_with(check_name, 'NO_') THEN 'REJECT' ELSE 'WARN' END AS severity,
       failures
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (analysis_id, source_id))
      INTO NAME check_name VALUE failures)
