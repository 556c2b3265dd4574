SELECT topic, log_partition, log_offset,
    CAST((row_number() OVER by_time - 1) % 3 AS INTEGER) AS new_partition,
    (row_number() OVER by_time - 1) // 3 AS new_offset
FROM (SELECT DISTINCT topic, log_partition, log_offset, log_time FROM wire_messages)
WINDOW by_time AS (PARTITION BY topic ORDER BY log_time, log_partition, log_offset)
