-- The given accepted lines with the standard flags and their risk.
SELECT *,
  transaction_id AS txid,
  10 * amount * count(*) OVER account > 18 * sum(amount) OVER account AS large_amount,
  sum(net) OVER (PARTITION BY analysis_id, transaction_id) <> 0 AS unbalanced,
  100 * count(*) OVER account < count(*) OVER analysis AS rare_account,
  min(transaction_id) OVER twins <> max(transaction_id) OVER twins AS duplicate_amount,
  isodow(effective_date) >= 6 AS weekend,
  last_day(effective_date) - effective_date < 3 AS month_end,
  amount > 0 AND amount = floor(amount) AS round_amount,
  coalesce(10000 * count(*) OVER (PARTITION BY analysis_id, digit)
           > 2 * {{benford:digit}} * count(*) OVER analysis, false) AS leading_digit,
  2500 * large_amount::INT + 2000 * unbalanced::INT + 1500 * rare_account::INT
    + 1000 * (duplicate_amount::INT + weekend::INT + month_end::INT)
    + 500 * (round_amount::INT + leading_digit::INT) AS risk
FROM (SELECT *, {{first_digit:amount}} AS digit FROM {{}})
WINDOW analysis AS (PARTITION BY analysis_id),
       account AS (PARTITION BY analysis_id, account_id),
       twins AS (PARTITION BY analysis_id, account_id, amount)
