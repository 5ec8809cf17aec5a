WITH incoming AS (FROM {{source_log_rows}} WHERE servertime IS NOT NULL),
changes AS (FROM incoming EXCEPT FROM lost_visibility_log)
SELECT *, if(id IN (SELECT id FROM lost_visibility_log), 'updated', 'inserted') AS action FROM changes
UNION ALL
SELECT *, 'kept' FROM {{logged_events}} WHERE id NOT IN (SELECT id FROM changes)
