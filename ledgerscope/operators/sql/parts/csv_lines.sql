-- Distinct CSV records with their status, and in `line` the typed fields of those that are OK.
WITH texts AS (
  SELECT *, [nullif(cells[list_position(fields, f)], '')
             FOR f IN ['rowid', 'transaction_id', 'effective_date', 'company_code', 'account_id',
                       'debit', 'credit', 'memo']] AS t
  FROM ({{csv_records}})
), typed AS (
  SELECT *, struct_pack(rowid := {{plain_integer:t[1]}}, transaction_id := {{plain_integer:t[2]}},
                        effective_date := {{strict_date:t[3]}}, company_code := t[4],
                        account_id := t[5], debit := {{plain_money:t[6]}},
                        credit := {{plain_money:t[7]}}, memo := t[8]) AS v
  FROM texts
)
SELECT record_id, source_id, analysis_id, file_name,
       CASE WHEN len(missing_fields) + len(ambiguous_fields) > 0 THEN 'BAD_HEADER'
            WHEN len(cells) IS DISTINCT FROM len(headers) THEN 'MALFORMED'
            WHEN v.rowid IS NULL OR v.transaction_id IS NULL OR v.effective_date IS NULL
                 OR v.account_id IS NULL OR v.debit IS NULL OR v.credit IS NULL THEN 'BAD_VALUE'
            ELSE 'OK' END AS status,
       CASE WHEN status = 'OK' THEN v END AS line
FROM typed
