-- Requests with the host and result id of their link.
SELECT * EXCLUDE (target, segments),
       CASE WHEN host IS NOT NULL
            THEN nullif(segments[list_position(segments, 'analysis') + 1], '')
       END AS analysis_result_id
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(analysis_url, 'https?://\S*')
         THEN string_split(regexp_extract(analysis_url, '://([^?#]*)', 1), '/') END AS target,
    nullif(lower(regexp_replace(regexp_replace(target[1], '.*@', ''), ':[^\]]*$', '')), '') AS host,
    target[2:] AS segments
  FROM review_requests
)
