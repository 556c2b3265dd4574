WITH states AS (
    SELECT *
    FROM device_updates
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_key, log_time ORDER BY log_offset DESC, log_partition DESC) = 1
), judged AS (
    SELECT t.record_key, t.log_time,
        CASE
            WHEN t.record_key IS NULL THEN 'null_key'
            WHEN t.record_key NOT IN (SELECT record_key FROM states) THEN 'unknown_device'
            WHEN s.log_time IS NULL THEN 'not_yet_registered'
            WHEN s.id IS NULL THEN 'deleted'
        END AS reason
    FROM (SELECT DISTINCT * FROM temperature_telemetry WHERE temperature IS NOT NULL) t
    ASOF LEFT JOIN states s ON t.record_key = s.record_key AND t.log_time >= s.log_time
)
SELECT record_key, reason, count(*) AS readings, min(log_time) AS first_time, max(log_time) AS last_time
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
