WITH devices AS (
    SELECT *
    FROM device_updates
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
        AND id IS NOT NULL
)
SELECT model, firmware, count(DISTINCT record_key) AS devices, count(temperature) AS readings,
    count(*) FILTER (CAST(temperature AS BIGINT) - temperature_threshold BETWEEN 1 AND 4) AS warnings,
    count(*) FILTER (CAST(temperature AS BIGINT) - temperature_threshold >= 5) AS high_alerts,
    (warnings + high_alerts) / nullif(readings, 0) AS alert_rate
FROM devices
LEFT JOIN (SELECT DISTINCT * FROM temperature_telemetry) USING (record_key)
GROUP BY model, firmware
