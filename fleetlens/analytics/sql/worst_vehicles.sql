SELECT company_id, month_start,
       (row_number() OVER (PARTITION BY company_id, month_start ORDER BY sum(seconds) DESC, deviceid))::INT AS place,
       deviceid, registration_num, sum(seconds)::BIGINT AS offline_seconds, count(*) AS device_days,
       count(*) FILTER (seconds = 86400) AS full_loss_days
FROM {{clean_device_days}}
JOIN (SELECT company_id, deviceid, min(registration_num) AS registration_num FROM {{fleet_members}} GROUP BY ALL)
    USING (company_id, deviceid)
GROUP BY company_id, month_start, deviceid, registration_num
HAVING sum(seconds) > 0
QUALIFY place <= 10
