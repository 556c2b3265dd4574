SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, log_time) - to_minutes(back) AS window_start,
    count(*) AS readings,
    avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
    avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM sensor_telemetry)
WHERE sensor_id IS NOT NULL
GROUP BY ALL
