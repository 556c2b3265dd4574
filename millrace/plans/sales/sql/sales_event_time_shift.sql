WITH sales AS (
    SELECT DISTINCT *,
        CASE
            WHEN sold_ms BETWEEN -30610224000000 AND 253402300799999 THEN make_timestamptz(sold_ms * 1000)
            ELSE log_time
        END AS sale_time
    FROM sales_topic
    WHERE category IS NOT NULL
), by_log AS (
    SELECT category, time_bucket(INTERVAL 1 HOUR, log_time) AS hour_start, count(*) AS n, sum(price) AS revenue
    FROM sales
    GROUP BY ALL
), by_sale AS (
    SELECT category, time_bucket(INTERVAL 1 HOUR, sale_time) AS hour_start, count(*) AS n, sum(price) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT category, hour_start,
    coalesce(by_log.n, 0) AS records_by_log, coalesce(by_log.revenue, 0) AS revenue_by_log,
    coalesce(by_sale.n, 0) AS records_by_sale, coalesce(by_sale.revenue, 0) AS revenue_by_sale
FROM by_log
FULL JOIN by_sale USING (category, hour_start)
