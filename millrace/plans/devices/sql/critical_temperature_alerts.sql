-- Every column but alert_timestamp, which is the time of processing.
WITH devices AS (
    SELECT *
    FROM device_updates
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
        AND id IS NOT NULL
)
SELECT record_key, t.id, temperature, temperature_threshold,
    CAST(temperature AS BIGINT) - temperature_threshold AS excess,
    CASE WHEN excess >= 5 THEN 'HIGH' ELSE 'WARNING' END AS alert_level,
    t.log_time
FROM temperature_telemetry t
JOIN devices USING (record_key)
WHERE temperature > temperature_threshold
