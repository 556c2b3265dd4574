SELECT 'temperature-telemetry' AS topic, CAST(id AS VARCHAR) AS record_key,
    printf('{"id":%d, "temperature":%d}', id, temperature) AS record_value,
    'client' AS header_key, 'java' AS header_value, log_time
FROM temperature_telemetry
WHERE id IS NOT NULL AND temperature IS NOT NULL
