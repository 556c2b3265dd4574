SELECT 'sales-transactions' AS topic, category AS record_key, transaction_id, product_id, category, quantity,
    CAST(price AS DOUBLE) AS price, inserted_at,
    epoch_ms(date_trunc('millisecond', inserted_at)) AS sold_ms,
    time_bucket(INTERVAL 1 HOUR, inserted_at + INTERVAL 5 SECOND) + INTERVAL 1 HOUR AS poll_time
FROM sales_transactions
