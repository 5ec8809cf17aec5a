SELECT company_id, "year", "month", count(*) AS report_rows, count(DISTINCT registration_num) AS registrations,
       count(*) - count(zone) AS rows_without_zone, sum(offline_duration)::BIGINT AS offline_seconds,
       min(report_date) AS first_day, max(report_date) AS last_day
FROM {{visibility_report}}
GROUP BY ALL
