WITH days AS {{clean_device_days}}
SELECT company_id, deviceid, d.report_date,
       (count(*) FILTER (d.report_date - e.report_date < 7))::INT AS days_in_window,
       100 * (1 - avg(e.seconds) FILTER (d.report_date - e.report_date < 7) / 86400) AS visibility_7d,
       100 * (1 - avg(e.seconds) FILTER (d.report_date - e.report_date >= 7) / 86400) AS previous_visibility_7d,
       visibility_7d - previous_visibility_7d AS change_points
FROM days d
JOIN days e USING (company_id, deviceid)
WHERE d.report_date - e.report_date BETWEEN 0 AND 13
GROUP BY 1, 2, 3
