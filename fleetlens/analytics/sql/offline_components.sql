SELECT deviceid, report_date, status_events, head_seconds, mid_seconds, tail_seconds, full_day_seconds, offline_duration
FROM {{device_whole_days}}
