WITH fed AS (
    SELECT transaction_id, product_id, category, quantity,
        CAST(TRY_CAST(round(CAST(price AS DOUBLE) * 100) AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(10, 2)) AS cents,
        date_trunc('second', log_time) AS inserted_at
    FROM transaction_feed
    WHERE length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
        AND quantity IS NOT NULL AND cents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, inserted_at ORDER BY log_offset, log_partition) = 1
)
SELECT * FROM sales_transactions
UNION ALL
SELECT * FROM fed ANTI JOIN sales_transactions USING (transaction_id, inserted_at)
