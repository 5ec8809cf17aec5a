WITH versions AS {{vehicle_attribute_history}},
retired AS (
    SELECT vehicle_id, arg_max(company_id, version) AS company_id, min(valid_from) AS retired_at
    FROM versions v
    WHERE NOT EXISTS (FROM versions w WHERE w.vehicle_id = v.vehicle_id AND w.version >= v.version AND w.active = 1)
    GROUP BY vehicle_id
)
SELECT r.*, count(DISTINCT l.id) AS events_since, count(DISTINCT l.id)
       FILTER (l.type = 'ignitionOn') AS ignitions_since,
       max(l.servertime) AS last_event_at
FROM retired r
LEFT JOIN device_vehicle_map m ON m.vehicleid = r.vehicle_id
LEFT JOIN lost_visibility_log l ON l.deviceid = m.deviceid AND l.servertime > r.retired_at
GROUP BY ALL
