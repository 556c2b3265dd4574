SELECT sensor_id, CAST(timezone('UTC', measured_at) AS DATE) AS measured_date, count(*) AS readings,
    CAST(min(temperature) FILTER (isfinite(temperature)) AS DOUBLE) AS min_temperature,
    CAST(max(temperature) FILTER (isfinite(temperature)) AS DOUBLE) AS max_temperature,
    avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity,
    avg(soil_fertility) FILTER (isfinite(soil_fertility)) AS mean_fertility,
    count(*) FILTER (hot) AS heat_alerts,
    count(*) FILTER (hot IS NOT TRUE AND humidity < 20) AS dry_alerts
FROM (SELECT DISTINCT *, temperature > 35 AND NOT isnan(temperature) AS hot FROM sensor_telemetry)
WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
GROUP BY ALL
