WITH checked AS (
    SELECT *,
        concat_ws(',',
            CASE WHEN sensor_id IS NULL THEN 'sensor_id' END,
            CASE WHEN measured_at IS NULL THEN 'measured_at' END,
            CASE WHEN temperature IS NULL THEN 'temperature' END,
            CASE WHEN humidity IS NULL THEN 'humidity' END,
            CASE WHEN soil_fertility IS NULL THEN 'soil_fertility' END) AS missing_fields
    FROM sensor_telemetry
)
SELECT log_partition, log_offset, sensor_id, measured_at, temperature, humidity, soil_fertility,
    missing_fields = '' AS conforms, missing_fields
FROM checked
