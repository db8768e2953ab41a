SELECT ledger_rowid AS rowid, count(l.rowid) AS matches,
       if(matches = 0, 'NONE', 'SEVERAL') AS problem
FROM (SELECT DISTINCT ledger_rowid FROM vendor_entries WHERE ledger_rowid IS NOT NULL)
LEFT JOIN journal_lines l ON l.rowid = ledger_rowid
GROUP BY ledger_rowid HAVING matches <> 1
