-- Events with usable coordinates.
SELECT id, deviceid, servertime, event_latitude AS latitude, event_longitude AS longitude
FROM {{logged_events}}
WHERE abs(event_latitude) <= 90 AND abs(event_longitude) <= 180 AND NOT (event_latitude = 0 AND event_longitude = 0)
