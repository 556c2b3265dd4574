WITH days AS (
    SELECT CAST(timezone('UTC', log_time) AS DATE) AS log_date, record_key,
        CAST(count(DISTINCT date_trunc('minute', log_time)) AS INTEGER) AS hot_minutes,
        max(temperature) AS peak_temperature
    FROM temperature_telemetry
    WHERE record_key IS NOT NULL AND temperature >= 30
    GROUP BY ALL
)
SELECT log_date, CAST(row_number() OVER ranking AS INTEGER) AS place, record_key, hot_minutes, peak_temperature
FROM days
WINDOW ranking AS (PARTITION BY log_date ORDER BY hot_minutes DESC, peak_temperature DESC, record_key)
QUALIFY place <= 10
