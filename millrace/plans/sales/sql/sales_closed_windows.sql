SELECT category, date_trunc('minute', log_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, coalesce(sum(price), 0) AS total_revenue
FROM sales_topic
WHERE category IS NOT NULL
GROUP BY category, window_start
HAVING window_end + INTERVAL 24 HOUR <= (SELECT max(log_time) FROM sales_topic WHERE category IS NOT NULL)
