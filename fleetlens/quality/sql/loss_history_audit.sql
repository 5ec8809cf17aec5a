WITH stored AS (
    SELECT *, json_array(deviceid, zone) AS entry,
           count(DISTINCT (offline_duration, power_cut)) OVER (PARTITION BY company_id, report_date, deviceid, zone)
               AS variants
    FROM visibility_loss_history
)
SELECT company_id, report_date, count(*) AS stored_rows, count(DISTINCT deviceid) AS devices,
       count(*) - count(DISTINCT entry) AS surplus_rows,
       count(DISTINCT entry) FILTER (variants > 1) AS conflicting_entries,
       count(*) FILTER (offline_duration < 0 OR offline_duration > 86400 OR power_cut NOT IN (0, 1)) AS impossible_rows,
       surplus_rows + conflicting_entries + impossible_rows = 0 AS is_clean
FROM stored
GROUP BY company_id, report_date
