WITH clocked AS (
    SELECT *, date_trunc('minute', log_time) AS minute_start,
        max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset) AS clock
    FROM sales_topic
    WHERE record_key IS NOT NULL
)
SELECT grace_seconds, count(log_offset) AS dropped_records,
    count(DISTINCT (record_key, minute_start)) FILTER (log_offset IS NOT NULL) AS windows_affected,
    coalesce(sum(price), 0) AS lost_revenue
FROM (SELECT unnest([0, 10, 60, 600, 3600, 86400]) AS grace_seconds)
LEFT JOIN (SELECT DISTINCT * FROM clocked) ON clock >= minute_start + to_seconds(60 + grace_seconds)
GROUP BY grace_seconds
