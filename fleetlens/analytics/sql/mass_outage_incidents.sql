SELECT company_id, sub_zone, time_bucket(INTERVAL 10 MINUTE, started_at) AS slot_start, depot_devices,
       count(DISTINCT deviceid) AS devices_lost, min(started_at) AS first_loss_at
FROM {{outage_spans}}
JOIN {{depot_devices}} USING (deviceid)
GROUP BY 1, 2, 3, 4
HAVING devices_lost >= 3 AND 4 * devices_lost >= depot_devices
