WITH current_records AS (
    SELECT *
    FROM user_records
    WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT regionid, gender, count(*) AS user_count, max(registertime) AS newest_registertime
FROM current_records
GROUP BY ALL
