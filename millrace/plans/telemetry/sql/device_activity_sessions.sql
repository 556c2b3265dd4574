WITH gaps AS (
    SELECT record_key, log_time, temperature,
        epoch_us(log_time) - epoch_us(lag(log_time) OVER (PARTITION BY record_key ORDER BY log_time)) AS gap
    FROM temperature_telemetry
    WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY record_key ORDER BY log_time) AS session_no
    FROM gaps
)
SELECT record_key, min(log_time) AS first_time, max(log_time) AS last_time,
    count(*) AS readings, max(temperature) AS max_temperature
FROM numbered
GROUP BY record_key, session_no
