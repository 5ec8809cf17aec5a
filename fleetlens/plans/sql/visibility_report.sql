WITH combinations AS (
    SELECT *, count(*) FILTER (offline_duration = 86400) OVER (PARTITION BY deviceid) AS full_losses
    FROM {{report_combinations}}
),
dates AS (SELECT DISTINCT report_date FROM combinations)
SELECT rank() OVER (ORDER BY registration_num NULLS FIRST) AS cnt, report_date, registration_num,
       zone[:100] AS zone, sub_zone[:100] AS sub_zone, vehicle_type,
       ((86400 - offline_duration) * 100000 // 86400) / 1000 AS visibility,
       (offline_duration * 100000 // 86400) / 1000 AS visibility_loss,
       offline_duration, "year", "month", "day", week_num, if(full_losses > 1, full_losses, 0) AS "count",
       is_sunday, week_desc, company_id
FROM combinations
JOIN {{day_labels}} USING (report_date)
