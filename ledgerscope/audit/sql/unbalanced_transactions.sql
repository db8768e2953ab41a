SELECT analysis_id, transaction_id, min(effective_date) AS effective_date, count(*) AS line_count,
       coalesce(sum(debit), 0) AS total_debit, coalesce(sum(credit), 0) AS total_credit,
       sum(net) AS difference,
       count(DISTINCT [company_code]) FILTER (company_net <> 0) AS unbalanced_companies
FROM (SELECT *,
             sum(net) OVER (PARTITION BY analysis_id, transaction_id, company_code) AS company_net
      FROM ({{lines}}) WHERE transaction_id IS NOT NULL)
GROUP BY ALL HAVING unbalanced_companies > 0
