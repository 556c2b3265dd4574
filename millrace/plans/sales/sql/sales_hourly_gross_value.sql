SELECT category, date_trunc('hour', log_time) AS hour_start, count(*) AS sales,
    coalesce(sum(price * quantity), 0) AS gross_value
FROM sales_topic
WHERE category IS NOT NULL
GROUP BY category, hour_start
