WITH outdated AS (
  SELECT analysis_id, analysis_result_id, currency_code = 'USD' AS usd
  FROM analyses a LEFT JOIN ({{latest_runs}}) USING (analysis_id)
  WHERE analysis_type = 'GENERAL_LEDGER'
    AND (started_at IS NULL OR EXISTS (SELECT 1 FROM journal_lines l
                                       WHERE l.analysis_id = a.analysis_id
                                         AND loaded_at > started_at))
), flags AS (
  SELECT *, amount * count(*) OVER account > if(usd, 3, 2) * sum(amount) OVER account AS large,
         sum(net) OVER (PARTITION BY analysis_id, transaction_id) <> 0 AS unbalanced,
         isodow(effective_date) >= 6 AS weekend
  FROM ({{accepted_lines}}) JOIN outdated USING (analysis_id)
  WINDOW account AS (PARTITION BY analysis_id, account_id)
)
SELECT analysis_id, rowid, analysis_result_id AS previous_result_id,
       10000 * (if(usd, 5, 2) * large::INT + if(usd, 3, 4) * unbalanced::INT + weekend::INT)
         // if(usd, 9, 7) AS risk
FROM flags
