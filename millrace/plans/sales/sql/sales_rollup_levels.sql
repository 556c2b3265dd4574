SELECT
    CASE grouping(sale_date, category)
        WHEN 0 THEN 'day_category' WHEN 1 THEN 'day' WHEN 2 THEN 'category' ELSE 'all'
    END AS grain,
    sale_date, category, count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(price) AS DECIMAL(20, 2)) AS total_revenue,
    CAST(sum(CAST(price AS DECIMAL(21, 2)) * quantity) AS DECIMAL(31, 2)) AS gross_value
FROM (SELECT *, CAST(timezone('UTC', inserted_at) AS DATE) AS sale_date FROM sales_transactions)
GROUP BY CUBE (sale_date, category)
HAVING count(*) > 0
