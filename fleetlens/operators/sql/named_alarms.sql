-- Alarm events with the name in their attributes.
SELECT *, CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.alarm') END AS alarm_type
FROM {{logged_events}}
WHERE type = 'alarm'
