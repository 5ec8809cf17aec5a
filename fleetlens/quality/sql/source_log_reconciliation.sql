SELECT coalesce(s.day, l.day) AS event_date, count(s.id) AS source_events,
       coalesce(sum(l.copies), 0)::BIGINT AS log_rows,
       count(*) FILTER (s.id = l.id) AS in_both, count(*) FILTER (l.id IS NULL) AS source_only,
       count(*) FILTER (s.id IS NULL) AS log_only, log_rows - count(l.id) AS log_copies
FROM (SELECT id, eventtime::DATE AS day FROM tc_events) s
FULL JOIN (SELECT id, servertime::DATE AS day, count(*) AS copies FROM lost_visibility_log GROUP BY ALL) l
    ON l.id = s.id AND l.day = s.day
GROUP BY 1
