SELECT o.start_id, o.deviceid, o.started_at, o.seconds, if(c.id IS NULL, 'signal_loss', 'power_cut') AS cause,
       c.id AS cut_id, c.servertime AS cut_at
FROM {{outage_spans}} o
LEFT JOIN (FROM {{named_alarms}} WHERE alarm_type = 'powerCut') c
    ON c.deviceid = o.deviceid AND c.servertime BETWEEN o.started_at - INTERVAL 15 MINUTE AND o.started_at
QUALIFY row_number() OVER (PARTITION BY o.start_id ORDER BY c.servertime DESC, c.id DESC) = 1
