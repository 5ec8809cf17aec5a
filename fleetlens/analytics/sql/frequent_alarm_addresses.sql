SELECT lower(trim(address, ' ')) AS address_key, count(*) AS estimated_alarms,
       (sum(count(*)) OVER ())::BIGINT AS total_alarms
FROM {{safety_report}}
WHERE address_key <> ''
GROUP BY address_key
QUALIFY 500 * estimated_alarms >= total_alarms
