WITH published AS (
    SELECT 'company_vehicles_new' AS table_name, 1 AS load_order, vehicle_id AS key, to_json(v) AS content
    FROM company_vehicles_new v
    UNION ALL SELECT 'device_vehicle_map', 2, deviceid, to_json(m) FROM device_vehicle_map m
    UNION ALL SELECT 'devices', 3, id, to_json(d) FROM devices d
)
SELECT table_name, load_order, count(*) AS rows_published, count(DISTINCT content) AS distinct_rows,
       count(DISTINCT key) FILTER (key_rows > 1) AS repeated_keys
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS key_rows FROM published)
GROUP BY ALL
