-- Every column but alert_ms, which is the time of processing.
SELECT sensor_id,
    CASE WHEN hot THEN 'HIGH_TEMPERATURE' ELSE 'LOW_HUMIDITY' END AS alert_type,
    CASE WHEN hot THEN 'Temperature exceed 35ºC' ELSE 'humidity below 20%' END AS details,
    log_time
FROM (SELECT *, temperature > 35 AND NOT isnan(temperature) AS hot FROM sensor_telemetry)
WHERE hot OR humidity < 20
