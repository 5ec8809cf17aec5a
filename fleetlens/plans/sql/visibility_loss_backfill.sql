WITH windows AS (
    SELECT report_date + start_time[:8]::TIME AS start_date, report_date + end_time[:8]::TIME AS end_date
    FROM {{logged_days}}, report_settings
)
FROM {{active_company_analysis}}
