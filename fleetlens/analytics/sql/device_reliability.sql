WITH observed AS (
    SELECT deviceid,
           date_diff('second', min(whole_second),
               (SELECT max(servertime)::DATE + INTERVAL 1 DAY FROM lost_visibility_log))
               AS observed_seconds
    FROM {{numbered_statuses}}
    GROUP BY deviceid
)
SELECT deviceid, observed_seconds, count(start_id) AS outages, coalesce(sum(seconds), 0)::BIGINT AS offline_seconds,
       coalesce(max(seconds), 0) AS longest_seconds, 1 - offline_seconds / observed_seconds AS availability,
       (observed_seconds - offline_seconds) / nullif(outages, 0) AS mean_seconds_between,
       avg(seconds) FILTER (ended_at IS NOT NULL) AS mean_seconds_to_recover
FROM observed
LEFT JOIN {{outage_spans}} USING (deviceid)
GROUP BY deviceid, observed_seconds
