SELECT hot.log_partition, hot.log_offset, hot.sensor_id, hot.log_time AS hot_time,
    min(dry.log_time) AS first_dry_time
FROM sensor_telemetry hot
LEFT JOIN (SELECT * FROM sensor_telemetry WHERE humidity < 20) dry
    ON dry.sensor_id = hot.sensor_id
    AND dry.log_time > hot.log_time AND dry.log_time <= hot.log_time + INTERVAL 30 MINUTE
WHERE hot.sensor_id IS NOT NULL AND hot.temperature > 35 AND NOT isnan(hot.temperature)
GROUP BY ALL
