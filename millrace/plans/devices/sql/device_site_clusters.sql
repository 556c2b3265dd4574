WITH RECURSIVE devices AS (
    SELECT *
    FROM device_updates
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
        AND id IS NOT NULL
), located AS MATERIALIZED (
    SELECT *
    FROM devices
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), links AS MATERIALIZED (
    SELECT a.record_key AS one, b.record_key AS other
    FROM located a
    JOIN located b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 500
), connected AS (
    SELECT record_key, record_key AS member FROM located
    UNION
    SELECT record_key, other FROM connected JOIN links ON member = one
)
SELECT record_key, min(member) AS site_key, count(*) AS site_size
FROM connected
GROUP BY record_key
