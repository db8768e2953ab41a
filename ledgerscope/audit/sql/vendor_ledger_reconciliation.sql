SELECT e.*, -net AS ledger_amount, subledger_amount + net AS difference,
       CASE WHEN ledger_rowid IS NULL THEN 'UNPOSTED' WHEN net IS NULL THEN 'NO_LINE'
            WHEN difference = 0 THEN 'MATCHED' ELSE 'DIFFERENT' END AS status
FROM (SELECT analysis_id, ledger_rowid, count(*) AS entries,
             coalesce(sum(amount), 0) AS subledger_amount
      FROM (SELECT DISTINCT * FROM vendor_entries) GROUP BY ALL) e
LEFT JOIN ({{lines}}) l ON l.rowid = ledger_rowid
