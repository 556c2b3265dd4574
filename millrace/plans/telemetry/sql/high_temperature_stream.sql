SELECT record_key, id, temperature, log_time
FROM temperature_telemetry
WHERE temperature >= 30
