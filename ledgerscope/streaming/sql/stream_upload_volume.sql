SELECT organization_name, date_trunc('hour', sent_at) AS hour_start, count(*) AS records,
       count(*) FILTER (coalesce(record_text, '') = '') AS empty_records,
       count(*) - count(analysis_id) AS unassigned_records,
       coalesce(sum(strlen(record_text)), 0)::BIGINT AS text_bytes
FROM (SELECT DISTINCT * FROM upload_records) GROUP BY ALL
