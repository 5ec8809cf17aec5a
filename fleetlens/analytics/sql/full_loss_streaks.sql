WITH lost AS (SELECT DISTINCT deviceid, report_date FROM visibility_loss_history WHERE offline_duration = 86400),
firsts AS (FROM lost EXCEPT SELECT deviceid, report_date + 1 FROM lost),
lasts AS (FROM lost EXCEPT SELECT deviceid, report_date - 1 FROM lost)
SELECT f.deviceid, f.report_date AS first_day, l.report_date AS last_day,
       (l.report_date - f.report_date + 1)::INT AS days,
       EXISTS (
           FROM visibility_loss_history h
           WHERE h.deviceid = f.deviceid AND h.power_cut = 1 AND h.report_date IN (f.report_date, f.report_date - 1)
       ) AS after_power_cut,
       l.report_date = (SELECT max(report_date) FROM visibility_loss_history) AS ongoing
FROM firsts f
ASOF JOIN lasts l ON l.deviceid = f.deviceid AND l.report_date >= f.report_date
WHERE l.report_date <> f.report_date
