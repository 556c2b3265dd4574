SELECT CAST(row_number() OVER (ORDER BY registertime DESC, log_offset, log_partition) AS INTEGER) AS place,
    registertime, userid, regionid, gender,
    CASE
        WHEN registertime BETWEEN -30610224000000 AND 253402300799999 THEN make_timestamptz(registertime * 1000)
    END AS registered_at
FROM user_records
WHERE registertime IS NOT NULL
QUALIFY place <= 10
