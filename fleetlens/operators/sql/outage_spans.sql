-- Whole outages with their span in whole seconds.
WITH statuses AS {{numbered_statuses}},
starts AS (
    SELECT *, (SELECT max(n) FROM statuses t WHERE t.deviceid = s.deviceid) AS final_n,
           (SELECT max(servertime)::DATE + INTERVAL 1 DAY FROM lost_visibility_log) AS horizon
    FROM statuses s
    WHERE lost AND NOT EXISTS (FROM statuses p WHERE p.deviceid = s.deviceid AND p.n = s.n - 1 AND p.lost)
)
SELECT s.id AS start_id, s.deviceid, s.servertime AS started_at, o.servertime AS ended_at,
       s.whole_second AS span_start,
       coalesce(o.whole_second, s.horizon) AS span_end,
       date_diff('second', span_start, span_end) AS seconds,
       coalesce(o.n, s.final_n + 1) - s.n AS unknown_events
FROM starts s
ASOF LEFT JOIN (FROM statuses WHERE NOT lost) o ON o.deviceid = s.deviceid AND o.n > s.n
