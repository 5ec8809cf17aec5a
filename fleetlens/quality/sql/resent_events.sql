SELECT id, min(id) OVER alike AS first_id, deviceid, servertime, type, count(*) OVER alike AS sendings
FROM {{logged_events}}
WINDOW alike AS (PARTITION BY deviceid, servertime, type, positionid, geofenceid, attributes, maintenanceid)
QUALIFY id > first_id
