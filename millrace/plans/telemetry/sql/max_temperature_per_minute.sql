SELECT record_key, date_trunc('minute', log_time) AS window_start,
    CAST(greatest(max(temperature), 0) AS VARCHAR) AS max_temperature
FROM temperature_telemetry
WHERE record_key IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
