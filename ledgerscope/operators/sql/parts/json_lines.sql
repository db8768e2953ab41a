-- The valid JSON records, repeats included, with their typed fields.
SELECT * EXCLUDE (day) FROM (
  SELECT record_id, source_id, analysis_id, sent_at, record_text,
         doc ->> '$.effective_date' AS day,
         {{json_integer:rowid}} AS rowid, {{json_integer:transaction_id}} AS transaction_id,
         {{strict_date:day}} AS effective_date,
         doc ->> '$.company_code' AS company_code, doc ->> '$.account_id' AS account_id,
         {{json_money:debit}} AS debit, {{json_money:credit}} AS credit, doc ->> '$.memo' AS memo
  FROM (SELECT *, CASE WHEN json_valid(record_text) THEN record_text END AS doc
        FROM upload_records WHERE file_format = 'jsonl')
  WHERE json_type(doc, '$.account_id') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.company_code'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, '$.memo'), 'NULL') IN ('VARCHAR', 'NULL')
)
WHERE rowid IS NOT NULL AND transaction_id IS NOT NULL AND effective_date IS NOT NULL
  AND debit IS NOT NULL AND credit IS NOT NULL
