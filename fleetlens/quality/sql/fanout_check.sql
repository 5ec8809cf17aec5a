WITH links AS (SELECT DISTINCT * FROM device_vehicle_map WHERE vehicleid IS NOT NULL),
occurrences AS (
    SELECT 'event_id' AS issue, id AS key_id FROM lost_visibility_log
    UNION ALL SELECT 'device_mappings', deviceid FROM device_vehicle_map
    UNION ALL SELECT 'device_vehicles', deviceid FROM links
    UNION ALL SELECT 'vehicle_devices', vehicleid FROM links
    UNION ALL SELECT 'vehicle_listings', vehicle_id FROM company_vehicles_new
    UNION ALL SELECT 'vehicle_types', vehicle_id FROM vehicle_zones
    UNION ALL
    SELECT 'fleet_rows', deviceid
    FROM device_vehicle_map
    JOIN company_vehicles_new ON vehicle_id = vehicleid
    WHERE deviceid IN (SELECT id FROM devices)
)
SELECT issue, key_id, count(*) AS occurrences FROM occurrences GROUP BY issue, key_id HAVING count(*) > 1
