SELECT company_id, zone, vehicle_type, "year", "month", week_num, week_desc,
       count(*) FILTER (is_sunday = 'SUNDAYS') AS sunday_rows,
       count(*) FILTER (is_sunday = 'OTHER DAYS') AS other_rows,
       avg(visibility) FILTER (is_sunday = 'SUNDAYS') AS sunday_visibility,
       avg(visibility) FILTER (is_sunday = 'OTHER DAYS') AS other_visibility,
       count(*) FILTER ("count" > 0) AS chronic_rows
FROM {{visibility_report}}
WHERE offline_duration BETWEEN 0 AND 86400
GROUP BY ALL
