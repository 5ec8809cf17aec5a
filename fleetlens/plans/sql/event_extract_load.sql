SELECT e.*
FROM {{source_log_rows}} e
JOIN {{pending_runs}} w ON e.servertime BETWEEN w.start_date AND w.end_date
WHERE w.report_type = 'general_summary' AND w.stage = 'extract' AND e.id NOT IN (SELECT id FROM lost_visibility_log)
