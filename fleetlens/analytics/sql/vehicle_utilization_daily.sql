WITH trips AS (
    SELECT deviceid, date_trunc('second', servertime) AS began,
           date_trunc('second', lead(servertime) OVER timeline) AS ended
    FROM {{logged_events}}
    WHERE type IN ('ignitionOn', 'ignitionOff')
    WINDOW timeline AS (PARTITION BY deviceid ORDER BY servertime, id)
    QUALIFY type = 'ignitionOn' AND lead(type) OVER timeline = 'ignitionOff'
)
SELECT company_id, deviceid, report_date, count(*) FILTER (began::DATE = report_date) AS trips_started,
       sum(date_diff('second', greatest(began, report_date), least(ended, report_date + 1)))::BIGINT AS engine_seconds,
       100 * engine_seconds / 86400 AS utilization, (dayofweek(report_date) = 0)::INT AS is_sunday
FROM trips
JOIN {{company_devices}} USING (deviceid)
JOIN {{logged_days}} ON began::DATE = report_date OR (began < report_date AND report_date < ended)
GROUP BY company_id, deviceid, report_date
