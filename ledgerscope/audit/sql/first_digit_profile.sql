WITH digits AS (
  SELECT analysis_id, company_code, {{first_digit:amount}} AS own_digit,
         unnest(range(1, 10))::INT AS digit
  FROM ({{lines}}) WHERE amount > 0
)
SELECT analysis_id, company_code, digit, count(*) FILTER (own_digit = digit) AS line_count,
       line_count / count(*) AS observed_share, {{benford:digit}} / 10000 AS expected_share,
       10000 * line_count > 2 * {{benford:digit}} * count(*) AS excessive
FROM digits GROUP BY analysis_id, company_code, digit
