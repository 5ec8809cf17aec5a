-- Each depot's distinct devices, with their number.
SELECT *, count(*) OVER (PARTITION BY company_id, sub_zone) AS depot_devices
FROM (SELECT DISTINCT company_id, sub_zone, deviceid FROM {{fleet_members}} WHERE sub_zone IS NOT NULL)
