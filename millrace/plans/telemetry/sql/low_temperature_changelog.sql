SELECT record_key, id, temperature, log_time, log_partition, log_offset
FROM temperature_telemetry
WHERE record_key IS NOT NULL AND id IS NOT NULL AND temperature < 30
