WITH cuts AS (
    SELECT id AS cut_id, deviceid, servertime AS cut_at,
           if(lead(alarm_type) OVER timeline = 'powerRestored', lead(servertime) OVER timeline, NULL) AS restored_at
    FROM {{named_alarms}}
    WHERE alarm_type IN ('powerCut', 'powerRestored') AND deviceid IS NOT NULL
    WINDOW timeline AS (PARTITION BY deviceid ORDER BY servertime, id)
    QUALIFY alarm_type = 'powerCut'
)
SELECT cut_id, deviceid, cut_at, restored_at, date_diff('second', began, ended) AS unpowered_seconds,
       CASE WHEN ended IS NOT NULL THEN (
           SELECT coalesce(sum(date_diff('second', greatest(began, span_start), least(ended, span_end))), 0)
           FROM {{outage_spans}} o
           WHERE o.deviceid = c.deviceid AND span_start < ended AND span_end > began
       ) END::BIGINT AS offline_seconds
FROM (SELECT *, date_trunc('second', cut_at) AS began, date_trunc('second', restored_at) AS ended FROM cuts) c
