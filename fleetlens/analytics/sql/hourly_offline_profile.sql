WITH touched AS (
    SELECT *, unnest(generate_series(date_trunc('hour', span_start), span_end, INTERVAL 1 HOUR)) AS clock_hour
    FROM {{outage_spans}}
    JOIN {{company_devices}} USING (deviceid)
),
slots AS (
    SELECT DISTINCT company_id, w::INT AS weekday, h::INT AS "hour"
    FROM {{company_devices}}, range(1, 8) weekdays(w), range(24) hours(h)
)
SELECT s.*,
       coalesce(sum(date_diff('second', greatest(span_start, clock_hour),
           least(span_end, clock_hour + INTERVAL 1 HOUR))), 0)
           ::BIGINT AS offline_seconds,
       count(*) FILTER (span_start >= clock_hour) AS outages_started
FROM slots s
LEFT JOIN touched t ON t.company_id = s.company_id AND dayofweek(clock_hour) + 1 = s.weekday
    AND hour(clock_hour) = s."hour"
GROUP BY ALL
