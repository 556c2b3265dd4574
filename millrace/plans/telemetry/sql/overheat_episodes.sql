WITH ordered AS (
    SELECT record_key, log_time, temperature,
        lead(log_time) OVER by_time AS next_time,
        row_number() OVER by_time AS reading_no,
        count(*) FILTER (temperature < 30) OVER by_time AS cool_so_far
    FROM (SELECT DISTINCT * FROM temperature_telemetry)
    WHERE record_key IS NOT NULL AND temperature IS NOT NULL
    WINDOW by_time AS (PARTITION BY record_key ORDER BY log_time, log_offset, log_partition)
)
SELECT record_key,
    row_number() OVER (PARTITION BY record_key ORDER BY cool_so_far) AS episode_no,
    min(log_time) AS started_at, max(log_time) AS last_hot_at,
    last(next_time ORDER BY reading_no) AS recovered_at,
    count(*) AS readings, max(temperature) AS peak_temperature
FROM ordered
WHERE temperature >= 30
GROUP BY record_key, cool_so_far
