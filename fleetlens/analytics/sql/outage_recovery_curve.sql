WITH outages AS (
    SELECT company_id, seconds // 60 AS minutes, ended_at
    FROM {{outage_spans}} JOIN {{company_devices}} USING (deviceid)
),
steps AS (
    SELECT company_id, minutes,
           (SELECT count(*) FROM outages r WHERE r.company_id = o.company_id AND r.minutes >= o.minutes) AS at_risk,
           count(*) AS recovered
    FROM outages o
    WHERE ended_at IS NOT NULL
    GROUP BY company_id, minutes
)
SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY company_id ORDER BY minutes) AS still_offline FROM steps
