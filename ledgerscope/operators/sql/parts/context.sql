SELECT analysis_id, engagement_id, organization_id,
       CASE WHEN organization_id IS NOT NULL
            THEN concat_ws(' / ', organization_name, engagement_name, analysis_name) END AS label,
       'https://review.example/app/organization/' || organization_id AS organization_link,
       organization_link || '/engagement/' || engagement_id AS engagement_link
FROM analyses LEFT JOIN engagements USING (engagement_id)
