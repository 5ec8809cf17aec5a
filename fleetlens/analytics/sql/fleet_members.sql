SELECT DISTINCT company_id, deviceid, vehicle_id, registration_num, zone, sub_zone
FROM company_vehicles_new
JOIN device_vehicle_map ON vehicleid = vehicle_id
SEMI JOIN devices ON id = deviceid
