SELECT DISTINCT plate_key, vehicle_id,
       count(DISTINCT vehicle_id) OVER plate AS vehicles,
       count(DISTINCT company_id) OVER plate AS companies,
       count(DISTINCT registration_num) OVER plate AS spellings,
       min(vehicle_id) OVER plate AS first_vehicle_id
FROM (SELECT *, upper(regexp_replace(registration_num, '[^[:alnum:]]', '', 'g')) AS plate_key FROM company_vehicles_new)
WHERE plate_key <> ''
WINDOW plate AS (PARTITION BY plate_key)
QUALIFY vehicles > 1
