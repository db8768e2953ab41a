-- Subledger entries with the columns scope, party, day and amount, given flags and a risk.
SELECT *,
  coalesce(party IS NOT NULL
           AND 10 * size * count(size) OVER parties > 18 * sum(size) OVER parties, false)
    AS large_amount,
  party IS NOT NULL AND count(size) OVER (PARTITION BY scope, party, size) > 1 AS duplicate_amount,
  coalesce(isodow(day) >= 6, false) AS weekend,
  coalesce(last_day(day) - day < 3, false) AS month_end,
  coalesce(size > 0 AND size = floor(size), false) AS round_amount,
  coalesce(10000 * count(*) OVER (PARTITION BY scope, digit)
           > 2 * {{benford:digit}} * count(*) OVER (PARTITION BY scope), false) AS leading_digit,
  10000 * (2500 * large_amount::INT
           + 1000 * (duplicate_amount::INT + weekend::INT + month_end::INT)
           + 500 * (round_amount::INT + leading_digit::INT)) // 6500 AS risk
FROM (SELECT *, abs(amount)::DECIMAL(38,2) AS size, {{first_digit:amount}} AS digit FROM {{}})
WINDOW parties AS (PARTITION BY scope, party)
