WITH windows AS (FROM {{pending_runs}} WHERE report_type = 'general_summary' AND stage = 'analysis')
FROM {{active_company_analysis}}
WHERE company_id IN (SELECT company_id FROM active_companies WHERE processed = 0)
