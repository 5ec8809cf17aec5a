-- Every combination of a stored analysis row with the fleet tables, repeats included.
SELECT h.company_id, h.deviceid, h.report_date, h.offline_duration,
       v.registration_num, v.zone, v.sub_zone, t.vehicle_type
FROM visibility_loss_history h
JOIN device_vehicle_map m USING (deviceid)
JOIN company_vehicles_new v ON (v.vehicle_id, v.company_id) = (m.vehicleid, h.company_id)
LEFT JOIN vehicle_zones t USING (vehicle_id)
WHERE h.deviceid IN (SELECT id FROM devices)
