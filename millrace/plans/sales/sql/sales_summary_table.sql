SELECT category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
    coalesce(sum(price), 0) AS total_revenue,
    date_trunc('minute', log_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
FROM sales_topic
WHERE category IS NOT NULL
GROUP BY category, window_start
