SELECT organization_name, engagement_name, file_name, count(DISTINCT source_id) AS uploads,
       count(*) AS records, coalesce(sum(strlen(record_text)), 0)::BIGINT AS text_bytes,
       max(sent_at) AS last_sent_at,
       first(source_id ORDER BY sent_at DESC, record_id DESC) AS latest_source_id,
       ends_with(file_name, '.csv.gz') AS is_gzip_csv
FROM (SELECT DISTINCT * FROM upload_records) GROUP BY ALL
