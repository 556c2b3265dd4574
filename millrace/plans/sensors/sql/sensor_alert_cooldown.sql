WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT sensor_id, log_time,
        CASE
            WHEN temperature > 35 AND NOT isnan(temperature) THEN 'HIGH_TEMPERATURE'
            WHEN humidity < 20 THEN 'LOW_HUMIDITY'
        END AS alert_type
    FROM (SELECT DISTINCT * FROM sensor_telemetry)
    WHERE sensor_id IS NOT NULL AND alert_type IS NOT NULL
), sent AS (
    SELECT sensor_id, alert_type, min(log_time) AS sent_at FROM alerts GROUP BY ALL
    UNION ALL
    SELECT sensor_id, alert_type, min(log_time)
    FROM sent
    JOIN alerts USING (sensor_id, alert_type)
    WHERE log_time >= sent_at + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT sensor_id, alert_type, sent_at, count(*) - 1 AS held_back
FROM sent
JOIN alerts USING (sensor_id, alert_type)
WHERE log_time >= sent_at AND log_time < sent_at + INTERVAL 30 MINUTE
GROUP BY ALL
