WITH weeks AS (
    SELECT deviceid, report_date - dayofweek(report_date)::INT AS week_start,
           sum(86400 - offline_duration)::BIGINT AS visible_seconds
    FROM {{device_whole_days}}
    GROUP BY ALL
),
rates AS (
    SELECT w.deviceid, w.week_start,
           count(*) FILTER (alarm_type = 'hardAcceleration') AS accelerations,
           count(*) FILTER (alarm_type = 'hardBraking') AS brakings,
           count(*) FILTER (alarm_type = 'hardCornering') AS cornerings,
           w.visible_seconds, 360000 * count(a.id) / nullif(w.visible_seconds, 0) AS alarms_per_100_hours
    FROM weeks w
    LEFT JOIN {{safety_report}} a ON a.deviceid = w.deviceid AND a.report_date BETWEEN w.week_start AND w.week_start + 6
    GROUP BY w.deviceid, w.week_start, w.visible_seconds
)
SELECT company_id, rates.*,
       CASE WHEN visible_seconds > 0
           THEN rank() OVER (PARTITION BY company_id, week_start ORDER BY alarms_per_100_hours DESC NULLS LAST)
       END AS place
FROM rates
JOIN {{company_devices}} USING (deviceid)
