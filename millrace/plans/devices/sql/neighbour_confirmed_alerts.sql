WITH devices AS (
    SELECT *
    FROM device_updates
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
        AND id IS NOT NULL
), located AS MATERIALIZED (
    SELECT *
    FROM devices
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), near AS (
    SELECT a.record_key, b.record_key AS other
    FROM located a
    JOIN located b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE a.record_key <> b.record_key AND 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 1000
), alerts AS (
    SELECT DISTINCT record_key, time_bucket(INTERVAL 1 HOUR, t.log_time) AS hour_start
    FROM temperature_telemetry t
    JOIN located USING (record_key)
    WHERE temperature > temperature_threshold
)
SELECT own.record_key, own.hour_start, count(near.other) AS neighbours,
    count(theirs.record_key) AS alerting_neighbours
FROM alerts own
LEFT JOIN near ON near.record_key = own.record_key
LEFT JOIN alerts theirs ON theirs.record_key = near.other AND theirs.hour_start = own.hour_start
GROUP BY ALL
