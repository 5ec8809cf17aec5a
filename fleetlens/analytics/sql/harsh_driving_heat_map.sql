WITH placed AS (
    SELECT *, floor(latitude * cells_per_degree)::INT AS cell_y, floor(longitude * cells_per_degree)::INT AS cell_x
    FROM {{safety_report}}, (VALUES (2), (16), (128)) zooms(cells_per_degree)
    WHERE id IN (SELECT id FROM {{position_fixes}})
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS alarms,
       count(*) FILTER (alarm_type = 'hardAcceleration') AS accelerations,
       count(*) FILTER (alarm_type = 'hardBraking') AS brakings,
       count(*) FILTER (alarm_type = 'hardCornering') AS cornerings,
       count(DISTINCT deviceid) AS devices,
       first(address ORDER BY mentions DESC, address) FILTER (address <> '') AS top_address
FROM (SELECT *, count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, address) AS mentions FROM placed)
GROUP BY ALL
