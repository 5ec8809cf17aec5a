WITH before AS {{visibility_loss_backfill}},
completed_log AS (
    FROM lost_visibility_log
    UNION ALL
    FROM {{source_log_rows}}
    WHERE id NOT IN (SELECT id FROM lost_visibility_log) AND servertime::DATE IN {{logged_days}}
),
after AS (WITH lost_visibility_log AS (FROM completed_log) FROM {{visibility_loss_backfill}})
SELECT b.company_id, b.report_date, b.deviceid, b.zone,
       b.offline_duration AS old_offline_duration, a.offline_duration AS new_offline_duration,
       b.power_cut AS old_power_cut, a.power_cut AS new_power_cut
FROM before b
JOIN after a USING (company_id, report_date, deviceid)
WHERE a.zone IS NOT DISTINCT FROM b.zone AND (a.offline_duration <> b.offline_duration OR a.power_cut <> b.power_cut)
