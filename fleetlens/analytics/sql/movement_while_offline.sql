WITH fixes AS {{position_fixes}},
closed AS (FROM {{outage_spans}} WHERE ended_at IS NOT NULL),
vanished AS (
    SELECT DISTINCT ON (start_id) start_id, f.id AS before_id, latitude AS before_latitude,
           longitude AS before_longitude
    FROM closed o
    JOIN fixes f ON f.deviceid = o.deviceid AND f.servertime BETWEEN started_at - INTERVAL 1 HOUR AND started_at
    ORDER BY start_id, f.servertime DESC, f.id DESC
),
reappeared AS (
    SELECT DISTINCT ON (start_id) start_id, f.id AS after_id, latitude AS after_latitude, longitude AS after_longitude
    FROM closed o
    JOIN fixes f ON f.deviceid = o.deviceid AND f.servertime BETWEEN ended_at AND ended_at + INTERVAL 1 HOUR
    ORDER BY start_id, f.servertime, f.id
)
SELECT start_id, deviceid, seconds, vanished.* EXCLUDE (start_id), reappeared.* EXCLUDE (start_id),
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(after_latitude - before_latitude) / 2) ** 2
           + cos(radians(before_latitude)) * cos(radians(after_latitude))
             * sin(radians(after_longitude - before_longitude) / 2) ** 2
       ))) AS distance_km
FROM closed
JOIN vanished USING (start_id)
JOIN reappeared USING (start_id)
