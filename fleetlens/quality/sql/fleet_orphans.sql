WITH orphans AS (
    SELECT 'logged_device_unregistered' AS issue, l.deviceid AS key_id
    FROM lost_visibility_log l ANTI JOIN devices d ON d.id = l.deviceid
    UNION ALL
    SELECT 'mapped_device_unregistered', deviceid FROM device_vehicle_map ANTI JOIN devices ON id = deviceid
    UNION ALL
    SELECT 'device_without_vehicle', id
    FROM devices ANTI JOIN device_vehicle_map ON id = deviceid AND vehicleid IS NOT NULL
    UNION ALL
    SELECT 'mapped_vehicle_unknown', vehicleid
    FROM device_vehicle_map ANTI JOIN company_vehicles_new ON vehicle_id = vehicleid
    UNION ALL
    SELECT 'vehicle_without_device', vehicle_id
    FROM company_vehicles_new ANTI JOIN device_vehicle_map ON vehicle_id = vehicleid
    UNION ALL
    SELECT 'vehicle_without_type', v.vehicle_id
    FROM company_vehicles_new v ANTI JOIN vehicle_zones t ON t.vehicle_id = v.vehicle_id AND vehicle_type IS NOT NULL
    UNION ALL
    SELECT 'company_unlisted', company_id FROM company_vehicles_new ANTI JOIN active_companies USING (company_id)
)
SELECT issue, key_id, count(*) AS affected_rows FROM orphans WHERE key_id IS NOT NULL GROUP BY ALL
