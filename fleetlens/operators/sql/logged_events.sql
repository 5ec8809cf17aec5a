-- The log with each event once.
SELECT DISTINCT * FROM lost_visibility_log
