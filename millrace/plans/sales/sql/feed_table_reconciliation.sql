WITH sent AS (
    SELECT *, date_trunc('second', log_time) AS inserted_at,
        CAST(TRY_CAST(round(CAST(price AS DOUBLE) * 100) AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(10, 2)) AS feed_price
    FROM transaction_feed
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, inserted_at ORDER BY log_offset, log_partition) = 1
), kept AS (
    SELECT * FROM sales_transactions WHERE inserted_at >= (SELECT min(inserted_at) FROM sent)
)
SELECT transaction_id, inserted_at,
    CASE
        WHEN kept.price IS NULL THEN 'missing_in_table'
        WHEN sent.log_offset IS NULL THEN 'missing_in_feed'
        WHEN sent.product_id = kept.product_id AND sent.category = kept.category
            AND sent.quantity = kept.quantity AND feed_price = kept.price THEN 'equal'
        ELSE 'differs'
    END AS status,
    feed_price, kept.price AS table_price
FROM sent
FULL JOIN kept USING (transaction_id, inserted_at)
