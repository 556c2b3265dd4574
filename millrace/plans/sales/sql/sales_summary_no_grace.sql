WITH clocked AS (
    SELECT *, date_trunc('minute', log_time) AS minute_start,
        max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset) AS clock
    FROM sales_topic
    WHERE record_key IS NOT NULL
)
SELECT record_key AS category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
    coalesce(sum(price), 0) AS total_sales,
    epoch_ms(minute_start) AS window_start, window_start + 60000 AS window_end
FROM clocked
WHERE clock < minute_start + INTERVAL 1 MINUTE
GROUP BY record_key, minute_start
