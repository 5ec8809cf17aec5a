SELECT id, type, servertime, deviceid, 'recent' AS reason
FROM {{logged_events}}
WHERE servertime >= TIMESTAMP '2026-01-25'
UNION ALL
SELECT id, type, servertime, deviceid, 'last_status'
FROM {{numbered_statuses}}
WHERE servertime < TIMESTAMP '2026-01-25'
QUALIFY n = max(n) OVER (PARTITION BY deviceid)
