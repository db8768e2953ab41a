WITH RECURSIVE transactions AS (
  SELECT analysis_id, transaction_id, min(reverses_id) AS parent_id
  FROM journal_lines WHERE transaction_id IS NOT NULL GROUP BY ALL
), edges AS (
  SELECT t.* FROM transactions t
  JOIN transactions p ON p.analysis_id = t.analysis_id AND p.transaction_id = t.parent_id
  WHERE t.parent_id < t.transaction_id
), chains AS (
  SELECT DISTINCT analysis_id, e.parent_id AS transaction_id, NULL::BIGINT AS parent_id,
         e.parent_id AS root_id, 0 AS depth
  FROM edges e
  WHERE NOT EXISTS (SELECT 1 FROM edges p
                    WHERE p.analysis_id = e.analysis_id AND p.transaction_id = e.parent_id)
  UNION ALL
  SELECT e.*, root_id, depth + 1
  FROM chains c JOIN edges e ON e.analysis_id = c.analysis_id AND e.parent_id = c.transaction_id
)
SELECT *, count(*) OVER (PARTITION BY analysis_id, root_id) AS chain_size FROM chains
