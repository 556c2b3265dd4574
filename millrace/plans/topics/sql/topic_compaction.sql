SELECT topic, log_partition, record_key, log_offset, log_time, hex(payload) AS payload_hex
FROM wire_messages
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, log_partition, record_key ORDER BY log_offset DESC) = 1
