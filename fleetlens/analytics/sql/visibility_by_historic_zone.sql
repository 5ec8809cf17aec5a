WITH placed AS (
    SELECT d.company_id, d.month_start, d.seconds, u.vehicle_id IS NOT NULL AS matched, u.zone, u.sub_zone
    FROM {{clean_device_days}} d
    LEFT JOIN (SELECT deviceid, min(vehicleid) AS vehicleid FROM device_vehicle_map GROUP BY ALL) m USING (deviceid)
    LEFT JOIN vehicle_updates u ON u.vehicle_id = m.vehicleid AND u.pulled_at < d.report_date
    QUALIFY row_number() OVER (
        PARTITION BY d.company_id, d.deviceid, d.report_date ORDER BY u.pulled_at DESC, u.update_id DESC
    ) = 1
)
SELECT company_id, month_start, matched, zone, sub_zone, count(*) AS device_days,
       sum(seconds)::BIGINT AS offline_seconds, 100 * (1 - avg(seconds) / 86400) AS visibility
FROM placed
GROUP BY ALL
