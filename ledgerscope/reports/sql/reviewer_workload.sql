SELECT assigned_id, audit_area, email, count(*) AS tasks,
       count(*) FILTER (status = 'OPEN') AS open_tasks,
       count(*) FILTER (status = 'CONFIRMED') AS confirmed,
       count(*) FILTER (status = 'DISMISSED') AS dismissed,
       min(created_at) FILTER (status = 'OPEN') AS oldest_open_at,
       avg((epoch_us(closed_at) - epoch_us(created_at)) / 3600e6)
         FILTER (status <> 'OPEN' AND closed_at >= created_at) AS mean_hours_to_close
FROM (SELECT *, unnest(if(list_unique(audit_areas) > 0, list_distinct(audit_areas), [NULL]))
                  AS audit_area
      FROM review_tasks)
LEFT JOIN reviewers ON user_id = assigned_id
GROUP BY ALL
