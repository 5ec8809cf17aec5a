SELECT 'tbl_visibility' AS target, report_date, count(*) AS rows_after_first, count(*) AS rows_after_second,
       sum(offline_duration)::BIGINT AS offline_seconds
FROM {{visibility_report}}
GROUP BY report_date
UNION ALL
SELECT 'eco_driving', report_date, count(*), count(*), NULL
FROM {{safety_report}}
GROUP BY report_date
