SELECT routed_topic || '_v2' AS table_name, routed_topic, topic, log_partition, log_offset, record_key,
    CAST(octet_length(payload) AS INTEGER) AS payload_bytes
FROM (
    SELECT *, CASE topic WHEN 'mysql-sales_transactions' THEN 'sales-transactions' ELSE topic END AS routed_topic
    FROM wire_messages
)
