SELECT e.id, e.type, e.eventtime, e.deviceid,
       CASE
           WHEN e.eventtime IS NULL THEN 'missing_time'
           WHEN e.eventtime < TIMESTAMP '2026-01-01' OR e.eventtime > TIMESTAMP '2026-02-16 01:30:00'
               THEN 'implausible_time'
           WHEN e.deviceid IS NULL THEN 'missing_device'
           WHEN e.deviceid NOT IN (SELECT id FROM devices) THEN 'unregistered_device'
           WHEN NOT json_valid(e.attributes) THEN 'bad_attributes'
           WHEN json_type(e.attributes) <> 'OBJECT' THEN 'bad_attributes'
           WHEN e.positionid IS NOT NULL AND p.id IS NULL THEN 'missing_position'
           WHEN abs(p.latitude) > 90 OR abs(p.longitude) > 180 OR (p.latitude = 0 AND p.longitude = 0)
               THEN 'bad_coordinates'
           ELSE 'ok'
       END AS verdict
FROM tc_events e
LEFT JOIN tc_positions p ON p.id = e.positionid
