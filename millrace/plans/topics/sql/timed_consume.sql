SELECT topic, log_partition, log_offset, epoch_ms(date_trunc('millisecond', log_time)) AS log_ms, record_key,
    hex(payload) AS payload_hex, CAST(coalesce(len(headers), 0) AS INTEGER) AS header_count,
    try(decode([h.header_value FOR h IN headers IF h.header_key = 'client'][-1])) AS client
FROM wire_messages
WHERE topic = 'temperature-telemetry'
