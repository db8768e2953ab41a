-- The distinct valid records of both file formats, with the fields that scoring needs.
SELECT *, debit::DECIMAL(38,2) - credit AS net, abs(net) AS amount
FROM (
  SELECT record_id, rowid, transaction_id, effective_date, account_id, debit, credit
  FROM (SELECT record_id, unnest(line) FROM ({{csv_lines}}) WHERE status = 'OK')
  UNION
  SELECT record_id, rowid, transaction_id, effective_date, account_id, debit, credit
  FROM ({{json_lines}})
) JOIN (
  SELECT DISTINCT record_id, source_id, analysis_id, organization_name, engagement_name, sent_at
  FROM upload_records
) USING (record_id)
