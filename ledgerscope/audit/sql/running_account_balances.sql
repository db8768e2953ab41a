SELECT rowid, analysis_id, account_id, effective_date, net AS net_amount,
       sum(net) OVER (PARTITION BY analysis_id, account_id ORDER BY effective_date, rowid)
         AS balance,
       sign(balance) * sign(balance - net) < 0 AS sign_flip
FROM ({{lines}}) WHERE account_id IS NOT NULL AND effective_date IS NOT NULL
