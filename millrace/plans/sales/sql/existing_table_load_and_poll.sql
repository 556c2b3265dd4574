WITH fed AS (
    SELECT transaction_id, product_id, category, quantity,
        CAST(TRY_CAST(round(CAST(price AS DOUBLE) * 100) AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(10, 2)) AS cents,
        TIMESTAMPTZ '2025-06-09 00:00:00+00' AS inserted_at
    FROM transaction_feed
    WHERE length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
        AND quantity IS NOT NULL AND cents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY log_offset, log_partition) = 1
), stored AS (
    SELECT * FROM sales_transactions
    UNION ALL
    SELECT * FROM fed ANTI JOIN sales_transactions USING (transaction_id, inserted_at)
)
SELECT category AS record_key, transaction_id, product_id, category, quantity, CAST(price AS DOUBLE) AS price,
    inserted_at AS sold_at,
    greatest(date_trunc('hour', inserted_at + INTERVAL 3605 SECOND), TIMESTAMPTZ '2025-06-09 00:00:00+00')
        AS poll_time
FROM stored
