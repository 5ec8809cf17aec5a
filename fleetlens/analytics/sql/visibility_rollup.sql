WITH days AS {{clean_device_days}},
levels AS (
    SELECT 'zone' AS level, * FROM days
    UNION ALL SELECT 'company', * REPLACE (NULL AS zone) FROM days
    UNION ALL SELECT 'all', * REPLACE (NULL AS company_id, NULL AS zone) FROM days
)
SELECT level, month_start, company_id, zone, count(DISTINCT deviceid) AS devices, count(*) AS device_days,
       sum(seconds)::BIGINT AS offline_seconds, count(*) FILTER (seconds = 86400) AS full_loss_days,
       count(*) FILTER (had_power_cut) AS power_cut_days, 100 * (1 - avg(seconds) / 86400) AS visibility
FROM levels
GROUP BY ALL
