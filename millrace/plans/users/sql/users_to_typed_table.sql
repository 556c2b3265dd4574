SELECT 'users_v2' AS table_name, make_timestamptz(u.registertime * 1000) AS registertime,
    userid, regionid, gender
FROM user_records u
WHERE u.registertime BETWEEN -30610224000000 AND 253402300799999
    AND userid IS NOT NULL AND regionid IS NOT NULL AND gender IS NOT NULL
