SELECT CAST(row_number() OVER (ORDER BY log_offset, log_partition) AS INTEGER) AS change_no,
    category, window_start,
    CAST(coalesce(sum(quantity) OVER so_far, 0) AS BIGINT) AS total_quantity,
    coalesce(sum(price) OVER so_far, 0) AS total_revenue
FROM (SELECT DISTINCT *, date_trunc('minute', log_time) AS window_start FROM sales_topic)
WHERE category IS NOT NULL
WINDOW so_far AS (PARTITION BY category, window_start ORDER BY log_offset, log_partition)
QUALIFY change_no <= 100
