WITH RECURSIVE series AS MATERIALIZED (
    SELECT log_partition, log_offset, sensor_id, log_time, CAST(humidity AS DOUBLE) AS reading,
        row_number() OVER (PARTITION BY sensor_id ORDER BY log_time, log_offset, log_partition) AS step
    FROM (SELECT DISTINCT * FROM sensor_telemetry)
    WHERE sensor_id IS NOT NULL AND isfinite(humidity)
), smoothed AS (
    SELECT sensor_id, step, reading AS smoothed_humidity FROM series WHERE step = 1
    UNION ALL
    SELECT series.sensor_id, series.step, 0.2 * reading + 0.8 * smoothed_humidity
    FROM smoothed
    JOIN series ON series.sensor_id = smoothed.sensor_id AND series.step = smoothed.step + 1
)
SELECT log_partition, log_offset, sensor_id, log_time, smoothed_humidity
FROM series
JOIN smoothed USING (sensor_id, step)
