-- The daily rule for every fleet device and logged day, with windows that end at 23:59:59.
WITH windows AS (
    SELECT report_date::TIMESTAMP AS start_date, report_date + TIME '23:59:59' AS end_date FROM {{logged_days}}
)
FROM {{device_windows}}
