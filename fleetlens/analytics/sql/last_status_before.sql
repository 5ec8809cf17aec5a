SELECT deviceid, report_date, last_status, last_status_time, last_event_id FROM {{device_whole_days}}
