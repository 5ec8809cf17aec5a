SELECT company_id, deviceid, servertime::DATE AS report_date, count(*) AS power_cuts,
       min(servertime) AS first_cut_at, max(servertime) AS last_cut_at
FROM {{named_alarms}}
JOIN {{company_devices}} USING (deviceid)
WHERE alarm_type = 'powerCut' AND servertime::TIME <= TIME '23:59:59'
GROUP BY ALL
