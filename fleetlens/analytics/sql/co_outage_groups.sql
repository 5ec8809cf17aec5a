WITH RECURSIVE losses AS (
    SELECT DISTINCT company_id, sub_zone, deviceid, date_trunc('minute', started_at) AS loss_minute
    FROM {{outage_spans}}
    JOIN {{depot_devices}} USING (deviceid)
),
links AS (
    SELECT a.deviceid, b.deviceid AS other
    FROM losses a
    JOIN losses b USING (company_id, sub_zone, loss_minute)
    WHERE a.deviceid <> b.deviceid
    GROUP BY 1, 2
    HAVING count(DISTINCT loss_minute) >= 3
),
reach(deviceid, other) AS (
    FROM links UNION SELECT r.deviceid, l.other FROM reach r JOIN links l ON l.deviceid = r.other
)
SELECT deviceid, (SELECT count(*) FROM links l WHERE l.deviceid = r.deviceid) AS partners,
       min(other) AS group_id, count(*) AS group_size
FROM reach r
GROUP BY deviceid
