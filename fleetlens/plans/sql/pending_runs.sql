WITH queues AS (
    SELECT *, 'extract' AS stage, -id AS turn FROM run_ledger WHERE visibility = 0
    UNION ALL SELECT *, 'analysis', id FROM run_ledger WHERE visibility_check = 0
    UNION ALL SELECT *, 'report', id FROM run_ledger
)
SELECT report_type, stage, id, start_date, end_date, count(*) OVER (PARTITION BY report_type, stage) AS candidates
FROM queues
QUALIFY turn = min(turn) OVER (PARTITION BY report_type, stage)
