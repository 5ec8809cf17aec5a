SELECT id, type, servertime, deviceid, positionid, geofenceid, alarm_type,
       event_latitude AS latitude, event_longitude AS longitude, address, servertime::DATE AS report_date
FROM {{named_alarms}}
WHERE alarm_type IN ('hardAcceleration', 'hardBraking', 'hardCornering')
