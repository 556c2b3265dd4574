SELECT DISTINCT record_key, log_time, schema_version, id, temperature, humidity, read_at
FROM temperature_telemetry
