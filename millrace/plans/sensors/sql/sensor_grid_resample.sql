WITH points AS (
    SELECT sensor_id, measured_at, CAST(humidity AS DOUBLE) AS reading
    FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(humidity)
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, measured_at ORDER BY log_offset DESC, log_partition DESC) = 1
), pairs AS (
    SELECT *, lead(measured_at) OVER by_time AS next_time, lead(reading) OVER by_time AS next_reading
    FROM points
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY measured_at)
), ticks AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, measured_at) + to_minutes(unnest([15, 30, 45, 60])) AS grid_time
    FROM pairs
    WHERE next_time <= measured_at + INTERVAL 60 MINUTE
)
SELECT sensor_id, measured_at AS grid_time, reading AS humidity, false AS interpolated
FROM points
WHERE epoch_us(measured_at) % 900000000 = 0
UNION ALL
SELECT sensor_id, grid_time,
    reading + (next_reading - reading) * (epoch_us(grid_time) - epoch_us(measured_at))
        / (epoch_us(next_time) - epoch_us(measured_at)),
    true
FROM ticks
WHERE grid_time < next_time
