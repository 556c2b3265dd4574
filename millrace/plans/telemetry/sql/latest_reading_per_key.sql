SELECT record_key, id, temperature, humidity, log_time, log_offset
FROM temperature_telemetry
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
    AND id IS NOT NULL
