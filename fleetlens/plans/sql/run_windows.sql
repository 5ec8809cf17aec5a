SELECT run_date, report_type,
       (run_date - 1) + start_time[:8]::TIME AS start_date,
       (run_date - 1) + end_time[:8]::TIME AS end_date,
       (dayname(run_date) = 'Monday')::INT AS is_sunday,
       prepared AS modelled_status, prepared AS ingested_status
FROM report_settings,
     (SELECT unnest(generate_series(DATE '2025-11-10', DATE '2026-02-16', INTERVAL 1 DAY))::DATE AS run_date),
     (VALUES ('vehicle_utilization', 0), ('general_summary', 1)) kinds(report_type, prepared)
