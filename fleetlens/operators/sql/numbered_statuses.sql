-- Status events, numbered along each device's whole history.
SELECT id, deviceid, type, servertime, date_trunc('second', servertime) AS whole_second,
       type = 'deviceUnknown' AS lost,
       row_number() OVER (PARTITION BY deviceid ORDER BY servertime, id) AS n
FROM {{logged_events}}
WHERE type IN ('deviceUnknown', 'deviceOnline') AND deviceid IS NOT NULL
