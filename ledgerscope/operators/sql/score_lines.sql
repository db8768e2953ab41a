SELECT analysis_id, rowid, txid, account_id, risk,
       concat_ws(',', if(large_amount, 'large_amount', NULL), if(unbalanced, 'unbalanced', NULL),
                 if(rare_account, 'rare_account', NULL),
                 if(duplicate_amount, 'duplicate_amount', NULL), if(weekend, 'weekend', NULL),
                 if(month_end, 'month_end', NULL), if(round_amount, 'round_amount', NULL),
                 if(leading_digit, 'leading_digit', NULL)) AS indicators
FROM ({{scored_ledger}}) WHERE risk >= 1500
