SELECT analysis_id, rowid, txid, amount, large_amount, unbalanced, rare_account, duplicate_amount,
       weekend, month_end, round_amount, leading_digit, risk
FROM ({{scored_ledger}})
