WITH shown AS (SELECT company_id, deviceid, report_date, count(*) AS times FROM {{report_combinations}} GROUP BY ALL)
SELECT company_id, month_start, count(*) AS device_days, count(*) - count(times) AS left_out,
       count(*) FILTER (times > 1) AS repeated, coalesce(sum(times), 0)::BIGINT AS report_rows
FROM {{clean_device_days}}
LEFT JOIN shown USING (company_id, deviceid, report_date)
GROUP BY ALL
