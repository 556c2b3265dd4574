WITH devices AS (
    SELECT *
    FROM device_updates
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
        AND id IS NOT NULL
), tried AS (
    SELECT record_key, model, CAST(temperature AS BIGINT) AS temperature,
        unnest([35, 36, 37, 38, 39, 40]) AS candidate
    FROM devices
    JOIN (SELECT DISTINCT * FROM temperature_telemetry WHERE temperature IS NOT NULL) USING (record_key)
)
SELECT model, candidate,
    count(*) FILTER (temperature - candidate BETWEEN 1 AND 4) AS warnings,
    count(*) FILTER (temperature - candidate >= 5) AS high_alerts,
    count(DISTINCT record_key) FILTER (temperature > candidate) AS devices_alerted
FROM tried
GROUP BY ALL
