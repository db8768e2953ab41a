WITH used AS ({{used_accounts:journal_lines}})
SELECT * REPLACE (category IS NOT NULL AS verified) FROM ({{suggestions:used}})
