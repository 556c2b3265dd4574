WITH counted AS (
    SELECT *, to_json([id, temperature_threshold]) || to_json([serial, firmware, model]) AS setup
    FROM device_updates
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_key, log_time ORDER BY log_offset DESC, log_partition DESC) = 1
), runs AS (
    SELECT *
    FROM counted
    QUALIFY setup IS DISTINCT FROM lag(setup) OVER (PARTITION BY record_key ORDER BY log_time)
)
SELECT record_key, log_time AS valid_from,
    lead(log_time) OVER (PARTITION BY record_key ORDER BY log_time) AS valid_to,
    id, serial, firmware, model, temperature_threshold
FROM runs
QUALIFY id IS NOT NULL
