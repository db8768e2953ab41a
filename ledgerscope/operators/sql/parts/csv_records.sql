-- Distinct CSV records with their headers, the field that each stands for, and their cells.
SELECT *,
  regexp_replace(header_line, '^' || chr(65279) || '"', '"' || chr(65279)) AS header_text,
  {{csv_fields:header_text}} AS headers,
  [MAP {'rowid': 'rowid', 'transactionid': 'transaction_id', 'txid': 'transaction_id',
        'effectivedate': 'effective_date', 'accountid': 'account_id', 'debit': 'debit',
        'credit': 'credit', 'companycode': 'company_code', 'memo': 'memo'
       }[lower(regexp_replace(h, '[^A-Za-z0-9]', '', 'g'))]
   FOR h IN coalesce(headers, [])] AS fields,
  [f FOR f IN ['account_id', 'credit', 'debit', 'effective_date', 'rowid', 'transaction_id']
   IF NOT list_contains(fields, f)] AS missing_fields,
  list_sort([f FOR f IN list_distinct(fields) IF len([g FOR g IN fields IF g = f]) > 1])
    AS ambiguous_fields,
  {{csv_fields:record_text}} AS cells
FROM (SELECT DISTINCT * FROM upload_records WHERE file_format = 'csv')
