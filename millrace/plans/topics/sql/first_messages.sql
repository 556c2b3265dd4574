SELECT topic,
    CAST(row_number() OVER (PARTITION BY topic ORDER BY log_offset, log_partition) AS INTEGER) AS place,
    log_partition, log_offset, record_key, hex(payload) AS payload_hex
FROM (SELECT DISTINCT * FROM wire_messages)
QUALIFY place <= 5
