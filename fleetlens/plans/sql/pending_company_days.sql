SELECT c.company_id, d.report_date,
       (SELECT count(*) FROM {{company_devices}} f WHERE f.company_id = c.company_id) AS fleet_devices
FROM active_companies c,
     (SELECT unnest(generate_series(DATE '2025-11-09', DATE '2026-02-07', INTERVAL 1 DAY))::DATE AS report_date) d
WHERE c.company_status = 1 AND c.processed = 0
  AND NOT EXISTS (FROM visibility_loss_history h WHERE h.company_id = c.company_id AND h.report_date = d.report_date)
