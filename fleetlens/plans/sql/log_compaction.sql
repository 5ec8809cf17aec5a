SELECT servertime::DATE AS event_date, count(*) AS rows_before, count(DISTINCT id) AS rows_after,
       rows_before - rows_after AS copies_removed, count(DISTINCT deviceid) AS devices,
       min(id) AS min_id, max(id) AS max_id
FROM lost_visibility_log
GROUP BY 1
