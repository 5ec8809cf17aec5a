-- The daily rule for every fleet device and every row of windows(start_date, end_date), which the
-- enclosing statement defines.
WITH statuses AS {{numbered_statuses}},
bounds AS (
    SELECT f.deviceid, w.start_date, w.end_date,
           max(s.n) FILTER (s.servertime < w.start_date) AS prior_n,
           min(s.n) FILTER (s.servertime::DATE = w.start_date::DATE) AS first_n,
           max(s.n) FILTER (s.servertime::DATE = w.start_date::DATE) AS last_n
    FROM (SELECT DISTINCT deviceid FROM {{fleet_members}}) f
    JOIN windows w ON true
    LEFT JOIN statuses s ON s.deviceid = f.deviceid
    GROUP BY ALL
),
pairs AS (
    SELECT u.deviceid, u.servertime::DATE AS day, sum(date_diff('second', u.whole_second, o.whole_second)) AS seconds
    FROM statuses u
    JOIN statuses o ON o.deviceid = u.deviceid AND o.n = u.n + 1 AND o.servertime::DATE = u.servertime::DATE
    WHERE u.lost AND NOT o.lost
    GROUP BY ALL
)
SELECT b.deviceid, b.start_date::DATE AS report_date,
       prior.type AS last_status, prior.servertime AS last_status_time, prior.id AS last_event_id,
       coalesce(b.last_n - b.first_n + 1, 0) AS status_events,
       if(prior.lost AND NOT opening.lost, date_diff('second', b.start_date, opening.whole_second), 0) AS head_seconds,
       coalesce(pairs.seconds, 0)::BIGINT AS mid_seconds,
       if(closing.lost, date_diff('second', closing.whole_second, b.end_date), 0) AS tail_seconds,
       if(prior.lost AND b.first_n IS NULL, 86400, 0)::BIGINT AS full_day_seconds,
       head_seconds + mid_seconds + tail_seconds + full_day_seconds AS offline_duration,
       (EXISTS (
           FROM {{named_alarms}} a
           WHERE a.deviceid = b.deviceid AND a.alarm_type = 'powerCut'
               AND a.servertime BETWEEN b.start_date AND b.end_date
       ))::INT AS power_cut
FROM bounds b
LEFT JOIN statuses prior ON prior.deviceid = b.deviceid AND prior.n = b.prior_n
LEFT JOIN statuses opening ON opening.deviceid = b.deviceid AND opening.n = b.first_n
LEFT JOIN statuses closing ON closing.deviceid = b.deviceid AND closing.n = b.last_n
LEFT JOIN pairs ON pairs.deviceid = b.deviceid AND pairs.day = b.start_date::DATE
