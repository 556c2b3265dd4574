WITH points AS (
    SELECT sensor_id, CAST(soil_fertility AS DOUBLE) AS y,
        (epoch_us(log_time) - epoch_us(max(log_time) OVER (PARTITION BY sensor_id))) / 86400e6 AS x
    FROM (SELECT DISTINCT * FROM sensor_telemetry)
    WHERE sensor_id IS NOT NULL AND isfinite(soil_fertility)
)
SELECT sensor_id, count(*) AS readings,
    CASE WHEN min(x) < 0 THEN covar_pop(x, y) / var_pop(x) END AS slope_per_day,
    avg(y) - slope_per_day * avg(x) AS fitted_last
FROM points
GROUP BY sensor_id
