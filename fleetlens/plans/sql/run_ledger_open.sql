SELECT (modelled_status + 1)::BIGINT AS id, * EXCLUDE (run_date), 0 AS visibility, 0 AS visibility_check,
       0 AS eco_driving_etl
FROM {{run_windows}}
WHERE run_date = DATE '2026-02-09'
