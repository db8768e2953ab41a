-- Distinct ledger lines with their net and absolute amounts.
SELECT *, coalesce(debit, 0)::DECIMAL(38,2) - coalesce(credit, 0) AS net, abs(net) AS amount
FROM (SELECT DISTINCT * FROM journal_lines)
