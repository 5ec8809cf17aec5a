-- Source events in the layout of the log.
SELECT e.* RENAME (eventtime AS servertime), p.latitude AS event_latitude, p.longitude AS event_longitude, p.address
FROM tc_events e
LEFT JOIN tc_positions p ON p.id = e.positionid
