WITH monthly AS (
  SELECT analysis_id, account_id, date_diff('month', DATE '2020-01-01', effective_date) AS month,
         sum(amount) AS activity
  FROM ({{lines}}) WHERE account_id IS NOT NULL GROUP BY ALL
), filled AS (
  SELECT analysis_id, account_id, month, coalesce(activity, 0) AS actual,
         if(month < 24, actual::DOUBLE, NULL) AS prior
  FROM (SELECT DISTINCT analysis_id, account_id, unnest(range(36)) AS month
        FROM monthly m WHERE m.month BETWEEN 0 AND 23)
  LEFT JOIN monthly USING (analysis_id, account_id, month)
)
SELECT analysis_id, account_id, (DATE '2020-01-01' + to_months(month::INT))::DATE AS month_start,
       actual,
       regr_intercept(prior, month) OVER account + regr_slope(prior, month) OVER account * month
         AS expected
FROM filled
WINDOW account AS (PARTITION BY analysis_id, account_id)
QUALIFY month >= 24
