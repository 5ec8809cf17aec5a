WITH visits AS (
    SELECT id AS enter_id, deviceid, geofenceid, servertime AS entered_at,
           if(lead(type) OVER timeline = 'geofenceExit', lead(servertime) OVER timeline, NULL) AS exited_at
    FROM {{logged_events}}
    WHERE type IN ('geofenceEnter', 'geofenceExit') AND deviceid IS NOT NULL AND geofenceid IS NOT NULL
    WINDOW timeline AS (PARTITION BY deviceid, geofenceid ORDER BY servertime, id)
    QUALIFY type = 'geofenceEnter'
),
stays AS (SELECT *, date_trunc('second', entered_at) AS began, date_trunc('second', exited_at) AS ended FROM visits)
SELECT enter_id, v.deviceid, geofenceid, entered_at, exited_at, date_diff('second', began, ended) AS dwell_seconds,
       CASE WHEN ended IS NOT NULL THEN
           coalesce(sum(date_diff('second', greatest(began, span_start), least(ended, span_end))) FILTER (seconds > 0),
               0)
       END::BIGINT AS offline_seconds
FROM stays v
LEFT JOIN {{outage_spans}} o ON o.deviceid = v.deviceid AND span_start < ended AND span_end > began
GROUP BY enter_id, v.deviceid, geofenceid, entered_at, exited_at, began, ended
