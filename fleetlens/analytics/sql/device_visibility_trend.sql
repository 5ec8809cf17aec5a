SELECT company_id, deviceid, count(*)::INT AS days, avg(seconds) AS mean_offline,
       regr_slope(seconds, age) AS slope_per_day,
       CASE WHEN min(seconds) < max(seconds) THEN regr_r2(seconds, age) END AS r_squared
FROM (
    SELECT *, report_date - min(report_date) OVER (PARTITION BY company_id, deviceid) AS age FROM {{clean_device_days}}
)
GROUP BY company_id, deviceid
HAVING count(*) >= 14
