WITH RECURSIVE fittings AS MATERIALIZED (
    SELECT DISTINCT id, nullif(serial, '') AS serial FROM device_updates WHERE id IS NOT NULL
), connected AS (
    SELECT id, id AS member FROM fittings
    UNION
    SELECT connected.id, b.id
    FROM connected
    JOIN fittings a ON a.id = member
    JOIN fittings b ON b.serial = a.serial
)
SELECT connected.id, min(member) AS group_id, count(DISTINCT member) AS group_size,
    count(DISTINCT serial) AS serial_count
FROM connected
JOIN fittings ON fittings.id = member
GROUP BY connected.id
