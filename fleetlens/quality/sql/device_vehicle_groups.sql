WITH RECURSIVE reach(deviceid, other) AS (
    SELECT deviceid, deviceid FROM device_vehicle_map
    UNION
    SELECT r.deviceid, b.deviceid
    FROM reach r
    JOIN device_vehicle_map a ON a.deviceid = r.other
    JOIN device_vehicle_map b ON b.vehicleid = a.vehicleid
),
members AS (SELECT deviceid, min(other) AS group_id FROM reach GROUP BY deviceid),
totals AS (
    SELECT group_id, count(DISTINCT deviceid) AS devices, count(DISTINCT vehicleid) AS vehicles,
           count(vehicleid) AS links
    FROM members
    JOIN (SELECT DISTINCT * FROM device_vehicle_map) USING (deviceid)
    GROUP BY group_id
)
SELECT deviceid, totals.*, links > 1 AS is_tangled FROM members JOIN totals USING (group_id)
