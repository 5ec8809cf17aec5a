WITH pulls AS (
    SELECT DISTINCT ON (vehicle_id, pulled_at) *,
           json_array(company_id, registration_num, zone, sub_zone, active) AS content
    FROM vehicle_updates
    ORDER BY vehicle_id, pulled_at, update_id DESC
),
changes AS (
    SELECT p.*
    FROM pulls p
    ASOF LEFT JOIN pulls earlier ON earlier.vehicle_id = p.vehicle_id AND earlier.pulled_at < p.pulled_at
    WHERE p.content IS DISTINCT FROM earlier.content
)
SELECT vehicle_id, (row_number() OVER timeline)::INT AS version, company_id, registration_num, zone, sub_zone, active,
       pulled_at AS valid_from, lead(pulled_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY vehicle_id ORDER BY pulled_at)
