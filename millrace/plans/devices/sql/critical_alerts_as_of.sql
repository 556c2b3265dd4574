WITH states AS (
    SELECT *
    FROM device_updates
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_key, log_time ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT t.log_partition, t.log_offset, t.record_key, t.log_time, temperature, temperature_threshold,
    CAST(temperature AS BIGINT) - temperature_threshold AS excess,
    CASE WHEN excess >= 5 THEN 'HIGH' ELSE 'WARNING' END AS alert_level
FROM (SELECT DISTINCT * FROM temperature_telemetry) t
ASOF JOIN states s ON t.record_key = s.record_key AND t.log_time >= s.log_time
WHERE s.id IS NOT NULL AND temperature > temperature_threshold
