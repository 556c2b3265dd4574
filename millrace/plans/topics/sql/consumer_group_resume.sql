WITH positions AS (
    SELECT group_name, topic, log_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM group_commits
    GROUP BY ALL
)
SELECT DISTINCT group_name, topic, log_partition, log_offset, record_key, log_time
FROM wire_messages
JOIN (SELECT DISTINCT group_name, topic FROM group_commits) USING (topic)
LEFT JOIN positions USING (group_name, topic, log_partition)
WHERE next_offset IS NULL OR log_offset >= next_offset
