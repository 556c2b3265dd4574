SELECT log_partition, log_offset, id, temperature,
    CASE WHEN schema_version >= 2 THEN humidity END AS humidity,
    CASE
        WHEN schema_version = 3 AND read_at BETWEEN -30610224000000 AND 253402300799999
        THEN make_timestamp(read_at * 1000)
    END AS read_at
FROM temperature_telemetry
WHERE schema_version IN (1, 2, 3) AND id IS NOT NULL AND temperature IS NOT NULL
