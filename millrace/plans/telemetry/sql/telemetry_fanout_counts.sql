SELECT 'high' AS branch, count(*) AS row_count,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM temperature_telemetry
WHERE temperature >= 30
UNION ALL
SELECT 'low', count(*), min(temperature), max(temperature)
FROM temperature_telemetry
WHERE temperature < 30 AND record_key IS NOT NULL
UNION ALL
SELECT 'dropped', count(*), min(temperature), max(temperature)
FROM temperature_telemetry
WHERE temperature IS NULL OR (temperature < 30 AND record_key IS NULL)
