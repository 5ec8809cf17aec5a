SELECT d.deviceid, d.report_date, d.offline_duration AS reported_seconds,
       sum(date_diff('second', greatest(span_start, report_date), least(span_end, report_date + 1)))::BIGINT
           AS actual_seconds,
       actual_seconds - reported_seconds AS missed_seconds
FROM {{device_whole_days}} d
JOIN {{outage_spans}} o ON o.deviceid = d.deviceid AND span_start < report_date + 1 AND span_end > report_date
GROUP BY 1, 2, 3
HAVING actual_seconds > 0
