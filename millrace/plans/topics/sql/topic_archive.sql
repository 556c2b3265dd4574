SELECT topic, CAST(timezone('UTC', log_time) AS DATE) AS log_date, log_partition, count(*) AS records,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
    CAST(coalesce(sum(len(headers)), 0) AS BIGINT) AS header_count
FROM (SELECT DISTINCT * FROM wire_messages)
GROUP BY ALL
