WITH fixes AS (
    SELECT *, row_number() OVER (PARTITION BY deviceid ORDER BY servertime, id) AS n FROM {{position_fixes}}
),
jumps AS (
    SELECT b.id, b.servertime AS jumped_at,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
           ))) AS km
    FROM fixes a
    JOIN fixes b ON b.deviceid = a.deviceid AND b.n = a.n + 1
    WHERE km >= 1 AND km > 200 * date_diff('second', a.servertime, b.servertime) / 3600
)
SELECT deviceid, count(*) AS fixes, count(km) AS jumps, max(km) AS longest_jump_km, max(jumped_at) AS last_jump_at
FROM fixes
LEFT JOIN jumps USING (id)
WHERE deviceid IS NOT NULL
GROUP BY deviceid
