SELECT analysis_id, lag(transaction_id) OVER numbers + 1 AS gap_start,
       transaction_id - 1 AS gap_end, gap_end - gap_start + 1 AS missing,
       lag(last_posted) OVER numbers AS posted_before, first_posted AS posted_after
FROM (SELECT analysis_id, transaction_id, min(posted_at) AS first_posted,
             max(posted_at) AS last_posted
      FROM journal_lines WHERE transaction_id IS NOT NULL GROUP BY ALL)
WINDOW numbers AS (PARTITION BY analysis_id ORDER BY transaction_id)
QUALIFY missing > 0
