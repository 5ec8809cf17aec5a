-- Every calendar day from the log's first to its last.
SELECT unnest(generate_series(min(servertime)::DATE, max(servertime)::DATE, INTERVAL 1 DAY))::DATE AS report_date
FROM lost_visibility_log
