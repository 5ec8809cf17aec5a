WITH dates AS (SELECT report_date FROM visibility_loss_history UNION SELECT servertime::DATE FROM lost_visibility_log)
FROM {{day_labels}}
