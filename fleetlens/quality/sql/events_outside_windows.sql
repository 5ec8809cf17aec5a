SELECT eventtime::DATE AS event_date, type, type IN ('deviceUnknown', 'deviceOnline') AS is_status,
       count(*) AS events, count(DISTINCT deviceid) AS devices
FROM tc_events, report_settings
WHERE eventtime::TIME > end_time[:8]::TIME
GROUP BY ALL
