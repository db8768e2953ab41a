WITH wanted AS (
  SELECT organization_name, engagement_name, count(DISTINCT source_id) AS uploads
  FROM upload_records WHERE engagement_name IS NOT NULL GROUP BY ALL
), stored AS (
  SELECT * FROM engagements
  QUALIFY engagement_id = min(engagement_id) OVER (PARTITION BY organization_name, engagement_name)
), pairs AS (
  SELECT *, (SELECT count(*) FROM engagements)::VARCHAR AS generation
  FROM stored FULL JOIN wanted USING (organization_name, engagement_name)
), organizations AS (
  SELECT organization_name, min(organization_id) AS known_id FROM engagements GROUP BY ALL
)
SELECT organization_name, engagement_name,
  coalesce(p.organization_id, known_id,
           sha256(to_json(['organization', generation, organization_name])::VARCHAR)[:24])
    AS organization_id,
  coalesce(p.engagement_id,
           sha256(to_json(['engagement', generation, organization_name, engagement_name])
                  ::VARCHAR)[:24]) AS engagement_id,
  known_id IS NULL AS organization_created, p.engagement_id IS NULL AS engagement_created,
  coalesce(uploads, 0) AS uploads
FROM pairs p LEFT JOIN organizations USING (organization_name)
