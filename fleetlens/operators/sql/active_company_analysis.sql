-- Analysis rows of all active companies for the enclosing statement's windows.
SELECT DISTINCT company_id, report_date, deviceid, zone, offline_duration, power_cut
FROM {{device_windows}}
JOIN {{fleet_members}} USING (deviceid)
JOIN active_companies USING (company_id)
WHERE company_status = 1
