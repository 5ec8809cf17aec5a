WITH alarms AS (
    SELECT *, coalesce(servertime - lag(servertime) OVER (PARTITION BY deviceid ORDER BY servertime, id)
                       > INTERVAL 5 MINUTE, true) AS opens
    FROM {{safety_report}}
    WHERE deviceid IS NOT NULL
)
SELECT o.id AS first_id, a.deviceid, min(a.servertime) AS started_at, max(a.servertime) AS ended_at, count(*) AS alarms,
       count(*) FILTER (a.alarm_type = 'hardAcceleration') AS accelerations,
       count(*) FILTER (a.alarm_type = 'hardBraking') AS brakings,
       count(*) FILTER (a.alarm_type = 'hardCornering') AS cornerings
FROM alarms a
ASOF JOIN (FROM alarms WHERE opens) o ON o.deviceid = a.deviceid AND o.servertime <= a.servertime
GROUP BY 1, 2
HAVING count(*) >= 3
