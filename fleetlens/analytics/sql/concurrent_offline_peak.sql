-- A peak begins at midnight or with an outage, so it is enough to count the open outages at those times.
WITH spans AS (FROM {{outage_spans}} JOIN {{company_devices}} USING (deviceid)),
moments AS (
    SELECT company_id, fleet_devices, span_start AS moment FROM spans
    UNION
    SELECT company_id, fleet_devices, report_date::TIMESTAMP FROM {{company_devices}}, {{logged_days}}
)
SELECT m.company_id, m.moment::DATE AS report_date, m.fleet_devices, count(s.start_id) AS peak_offline,
       m.moment AS peak_at
FROM moments m
LEFT JOIN spans s ON s.company_id = m.company_id AND s.span_start <= m.moment AND m.moment < s.span_end
GROUP BY m.company_id, m.fleet_devices, m.moment
QUALIFY row_number() OVER (PARTITION BY m.company_id, m.moment::DATE ORDER BY count(s.start_id) DESC, m.moment) = 1
