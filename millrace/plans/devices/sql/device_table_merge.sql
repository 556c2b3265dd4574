SELECT record_key, id, serial, firmware, model, temperature_threshold, latitude, longitude,
    log_time AS updated_at
FROM device_updates
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
    AND id IS NOT NULL
