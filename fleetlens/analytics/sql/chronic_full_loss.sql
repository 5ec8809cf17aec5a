SELECT deviceid, count(*) AS instances, count(DISTINCT report_date) AS lost_days,
       min(report_date) AS first_day, max(report_date) AS last_day
FROM {{report_combinations}}
WHERE offline_duration = 86400
GROUP BY deviceid
HAVING instances > 1
