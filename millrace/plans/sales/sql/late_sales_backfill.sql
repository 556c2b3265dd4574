WITH clocked AS (
    SELECT *, date_trunc('minute', log_time) AS minute_start,
        max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset) AS clock
    FROM sales_topic
    WHERE record_key IS NOT NULL
)
SELECT record_key AS category, minute_start AS window_start,
    count(*) FILTER (clock >= minute_start + INTERVAL 1 MINUTE) AS late_rows,
    sum(coalesce(price, 0)) FILTER (clock < minute_start + INTERVAL 1 MINUTE) AS sales_before,
    sum(coalesce(price, 0)) AS sales_after
FROM clocked
GROUP BY record_key, minute_start
HAVING late_rows > 0
