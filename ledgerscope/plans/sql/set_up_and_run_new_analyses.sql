WITH made AS (
  SELECT organization_name, engagement_name, count(DISTINCT record_id) AS records,
         sha256(to_json(['analysis', organization_name, engagement_name,
                         'General Ledger Analysis'])::VARCHAR)[:24] AS new_id
  FROM upload_records WHERE analysis_id IS NULL AND engagement_name IS NOT NULL GROUP BY ALL
), loaded AS (
  SELECT * REPLACE (new_id AS analysis_id)
  FROM (SELECT * FROM ({{valid_uploads}}) WHERE analysis_id IS NULL)
  JOIN made USING (organization_name, engagement_name)
), new_lines AS (
  SELECT * FROM loaded
  QUALIFY row_number() OVER (PARTITION BY analysis_id, rowid
                             ORDER BY sent_at DESC, record_id DESC) = 1
), scores AS (
  SELECT new_id, count(*) AS lines, count(*) FILTER (year(effective_date) <> 2021) AS outside,
         sum(risk)::BIGINT AS total_risk,
         sha256(to_json(['result', new_id, '1', NULL])::VARCHAR)[:24] AS analysis_result_id
  FROM ({{scored_lines:new_lines}}) GROUP BY ALL
)
SELECT organization_name, engagement_name,
       NOT EXISTS (SELECT 1 FROM engagements e WHERE e.organization_name = m.organization_name
                                                 AND e.engagement_name = m.engagement_name)
         AS engagement_created,
       new_id AS analysis_id, 'General Ledger Analysis' AS analysis_name, 'USD' AS currency_code,
       DATE '2021-01-01' AS period_start, DATE '2021-12-31' AS period_end,
       coalesce(lines, 0) AS line_count,
       records - (SELECT count(*) FROM loaded l WHERE l.new_id = m.new_id) AS rejected_records,
       coalesce(outside, 0) AS outside_period, total_risk, analysis_result_id
FROM made m LEFT JOIN scores USING (new_id)
