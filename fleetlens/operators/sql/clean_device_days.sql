-- The stored analysis table with one possible value per company, device and day.
SELECT company_id, deviceid, report_date, date_trunc('month', report_date)::DATE AS month_start,
       least(greatest(max(offline_duration), 0), 86400) AS seconds, min(zone) AS zone,
       bool_or(power_cut = 1) AS had_power_cut
FROM visibility_loss_history
GROUP BY ALL
