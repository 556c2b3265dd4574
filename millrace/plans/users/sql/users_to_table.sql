SELECT registertime, userid, regionid, gender
FROM user_records
WHERE registertime IS NOT NULL AND userid IS NOT NULL AND regionid IS NOT NULL AND gender IS NOT NULL
