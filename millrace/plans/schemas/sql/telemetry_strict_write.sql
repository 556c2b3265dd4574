SELECT log_partition, log_offset, schema_version,
    CASE
        WHEN id IS NULL THEN 'no_value'
        WHEN schema_version IS NULL OR schema_version NOT IN (1, 2) THEN 'unknown_schema'
        WHEN temperature IS NULL THEN 'missing_temperature'
        ELSE 'written'
    END AS outcome,
    id, temperature,
    CASE WHEN outcome = 'written' AND schema_version = 2 THEN humidity END AS humidity
FROM temperature_telemetry
