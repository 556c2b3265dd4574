SELECT topic, log_partition, since,
    (
        SELECT min(log_offset)
        FROM wire_messages later
        WHERE later.topic = hours.topic AND later.log_partition = hours.log_partition AND log_time >= since
    ) AS next_offset
FROM (SELECT DISTINCT topic, log_partition, date_trunc('hour', log_time) AS since FROM wire_messages) hours
