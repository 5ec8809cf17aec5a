-- Each company's distinct devices, with their number.
SELECT *, count(*) OVER (PARTITION BY company_id) AS fleet_devices
FROM (SELECT DISTINCT company_id, deviceid FROM {{fleet_members}})
