WITH products AS (
    SELECT CAST(date_trunc('week', timezone('UTC', inserted_at)) AS DATE) AS week_start, category, product_id,
        CAST(sum(price) AS DECIMAL(20, 2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM sales_transactions
    GROUP BY ALL
)
SELECT week_start, category, CAST(row_number() OVER ranking AS INTEGER) AS place,
    product_id, total_revenue, total_quantity
FROM products
WINDOW ranking AS (PARTITION BY week_start, category ORDER BY total_revenue DESC, product_id)
QUALIFY place <= 5
