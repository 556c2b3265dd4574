SELECT CAST(timezone('UTC', inserted_at) AS DATE) AS sale_date, count(*) AS row_count,
    count(DISTINCT transaction_id) AS transaction_ids,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(price) AS DECIMAL(20, 2)) AS total_price,
    min(inserted_at) AS first_inserted, max(inserted_at) AS last_inserted
FROM sales_transactions
GROUP BY ALL
