WITH updates AS (
    SELECT DISTINCT *, coalesce(id IS NOT NULL AND temperature < 30, false) AS is_low
    FROM temperature_telemetry
    WHERE record_key IS NOT NULL
)
SELECT log_partition, log_offset, record_key, log_time, temperature, IF(is_low, 'entered', 'left') AS change
FROM updates
QUALIFY is_low <> lag(is_low, 1, false) OVER (PARTITION BY record_key ORDER BY log_offset, log_partition)
