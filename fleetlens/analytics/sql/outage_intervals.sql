SELECT start_id, deviceid, started_at, ended_at, seconds, unknown_events FROM {{outage_spans}}
