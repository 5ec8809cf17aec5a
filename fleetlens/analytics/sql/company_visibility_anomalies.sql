WITH days AS (
    SELECT company_id, report_date, dayofweek(report_date) = 0 AS sunday, sum(seconds) / count(*) AS mean_offline
    FROM {{clean_device_days}}
    GROUP BY ALL
),
usual AS (SELECT company_id, sunday, median(mean_offline) AS usual_offline FROM days GROUP BY ALL),
spreads AS (
    SELECT company_id, sunday, usual_offline, median(abs(mean_offline - usual_offline)) AS spread
    FROM days JOIN usual USING (company_id, sunday)
    GROUP BY ALL
)
SELECT company_id, report_date, mean_offline, usual_offline, spread,
       (mean_offline - usual_offline) / (1.4826 * nullif(spread, 0)) AS score,
       coalesce(score > 3.5, false) AS is_anomaly
FROM days
JOIN spreads USING (company_id, sunday)
