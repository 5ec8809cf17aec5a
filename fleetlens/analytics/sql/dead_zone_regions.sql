WITH RECURSIVE placed AS (
    SELECT DISTINCT ON (start_id) o.deviceid, floor(latitude * 128)::INT AS cell_y,
           floor(longitude * 128)::INT AS cell_x
    FROM {{outage_spans}} o
    JOIN {{position_fixes}} f
        ON f.deviceid = o.deviceid AND f.servertime BETWEEN started_at - INTERVAL 30 MINUTE AND started_at
    ORDER BY start_id, f.servertime DESC, f.id DESC
),
dead AS (
    SELECT cell_y, cell_x, count(*) AS outages, count(DISTINCT deviceid) AS devices
    FROM placed
    GROUP BY cell_y, cell_x
    HAVING count(DISTINCT deviceid) >= 3
),
reach(cell_y, cell_x, y, x, reached_outages) AS (
    SELECT cell_y, cell_x, cell_y, cell_x, outages FROM dead
    UNION
    SELECT r.cell_y, r.cell_x, d.cell_y, d.cell_x, d.outages
    FROM reach r
    JOIN dead d ON d.cell_y BETWEEN r.y - 1 AND r.y + 1 AND d.cell_x BETWEEN r.x - 1 AND r.x + 1
)
SELECT dead.*, min([y, x])[1] AS region_y, min([y, x])[2] AS region_x, count(*) AS region_cells,
       sum(reached_outages)::BIGINT AS region_outages
FROM dead
JOIN reach USING (cell_y, cell_x)
GROUP BY ALL
