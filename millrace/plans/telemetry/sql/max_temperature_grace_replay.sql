WITH judged AS (
    SELECT record_key, temperature, date_trunc('minute', log_time) AS window_start,
        coalesce(epoch_us(max(log_time) OVER earlier) >= epoch_us(window_start) + 86400000000, false) AS late
    FROM (SELECT DISTINCT * FROM temperature_telemetry)
    WHERE record_key IS NOT NULL AND temperature IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT record_key, window_start,
    CASE WHEN bool_or(NOT late) THEN greatest(0, max(temperature) FILTER (NOT late)) END AS max_temperature,
    count(*) FILTER (NOT late) AS accepted,
    count(*) FILTER (late) AS expired
FROM judged
GROUP BY ALL
