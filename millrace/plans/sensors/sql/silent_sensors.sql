WITH signs AS (SELECT DISTINCT sensor_id, log_time FROM sensor_telemetry WHERE sensor_id IS NOT NULL)
SELECT sensor_id, log_time AS last_seen,
    lead(log_time) OVER (PARTITION BY sensor_id ORDER BY log_time) AS back_at
FROM signs
QUALIFY coalesce(back_at, max(log_time) OVER ()) > log_time + INTERVAL 6 HOUR
