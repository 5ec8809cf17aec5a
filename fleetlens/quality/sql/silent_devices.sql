WITH latest AS (
    SELECT company_id, deviceid,
           (SELECT max(servertime) FROM lost_visibility_log l WHERE l.deviceid = f.deviceid) AS last_seen_at,
           (SELECT arg_max(type, n) FROM {{numbered_statuses}} s WHERE s.deviceid = f.deviceid) AS last_status,
           (SELECT max(servertime)::DATE FROM lost_visibility_log) AS today
    FROM {{company_devices}} f
)
SELECT company_id, deviceid, last_seen_at, (today - last_seen_at::DATE)::INT AS silent_days, last_status,
       last_status IS DISTINCT FROM 'deviceUnknown' AS shown_as_visible
FROM latest
WHERE last_seen_at IS NULL OR last_seen_at < today - 2
