WITH events AS (
    SELECT *, CASE WHEN json_valid(attributes) THEN if(json_type(attributes) = 'OBJECT', attributes, NULL) END AS object
    FROM {{logged_events}}
),
members AS (
    SELECT object, m.key, arg_min(m.type, m.id) AS json_kind
    FROM (SELECT DISTINCT object FROM events), json_each(object) m
    GROUP BY ALL
)
SELECT type, key AS attribute_key,
       CASE
           WHEN attributes IS NULL THEN 'absent'
           WHEN object IS NULL THEN 'unreadable'
           WHEN json_kind IS NULL THEN 'no_keys'
           WHEN json_kind = 'VARCHAR' THEN 'string'
           WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(json_kind)
       END AS value_kind,
       count(*) AS event_count, count(DISTINCT deviceid) AS devices,
       min(servertime) AS first_seen_at, max(servertime) AS last_seen_at
FROM events
LEFT JOIN members USING (object)
GROUP BY ALL
