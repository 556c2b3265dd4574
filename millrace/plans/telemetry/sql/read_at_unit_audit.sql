WITH tried AS (
    SELECT id, log_time,
        abs(CAST(read_at AS HUGEINT) * 1000 - epoch_us(log_time)) <= 86400000000 AS fits_millis,
        abs(CAST(read_at AS HUGEINT) * 1000000 - epoch_us(log_time)) <= 86400000000 AS fits_seconds
    FROM (SELECT DISTINCT * FROM temperature_telemetry)
    WHERE id IS NOT NULL AND read_at IS NOT NULL
)
SELECT id,
    count(*) FILTER (fits_millis) AS as_millis,
    count(*) FILTER (fits_seconds AND NOT fits_millis) AS as_seconds,
    count(*) FILTER (NOT fits_seconds AND NOT fits_millis) AS unexplained,
    max(log_time) FILTER (fits_seconds AND NOT fits_millis) AS last_seconds_time
FROM tried
GROUP BY id
