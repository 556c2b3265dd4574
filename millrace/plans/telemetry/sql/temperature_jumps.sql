SELECT log_partition, log_offset, record_key, log_time,
    lag(temperature) OVER (PARTITION BY record_key, log_partition ORDER BY log_offset) AS previous_temperature,
    temperature,
    CAST(temperature AS BIGINT) - previous_temperature AS jump
FROM (SELECT DISTINCT * FROM temperature_telemetry)
WHERE record_key IS NOT NULL AND temperature IS NOT NULL
QUALIFY abs(jump) >= 10
