SELECT vehicle_id, company_id, registration_num, zone, sub_zone,
       if(vehicle_id IN (SELECT vehicle_id FROM company_vehicles_new), 'replaced', 'inserted') AS action
FROM (SELECT DISTINCT ON (vehicle_id) * FROM vehicle_updates ORDER BY vehicle_id, pulled_at DESC, update_id DESC)
WHERE active = 1
UNION ALL
SELECT DISTINCT *, 'kept' FROM company_vehicles_new WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_updates)
