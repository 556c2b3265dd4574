WITH delays AS (
    SELECT *, epoch_us(max(log_time) OVER so_far) - epoch_us(log_time) AS delay
    FROM (SELECT DISTINCT * FROM temperature_telemetry)
    WHERE record_key IS NOT NULL
    WINDOW so_far AS (PARTITION BY record_key, log_partition ORDER BY log_offset)
)
SELECT record_key, count(*) AS records,
    CAST(count(DISTINCT log_partition) AS INTEGER) AS partition_count,
    count(*) FILTER (delay > 0) AS out_of_order,
    max(delay) // 1000 AS worst_delay_ms,
    count(*) FILTER (CAST(id AS VARCHAR) <> record_key) AS wrong_key
FROM delays
GROUP BY record_key
