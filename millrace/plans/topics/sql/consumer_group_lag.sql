WITH positions AS (
    SELECT group_name, topic, log_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM group_commits
    GROUP BY ALL
), offered AS (
    SELECT DISTINCT group_name, topic, log_partition, log_offset, log_time
    FROM wire_messages
    JOIN (SELECT DISTINCT group_name, topic FROM group_commits) USING (topic)
)
SELECT group_name, topic, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (log_offset >= coalesce(next_offset, log_offset)) AS lag_records,
    min(log_time) FILTER (log_offset >= coalesce(next_offset, log_offset)) AS oldest_unread
FROM offered
FULL JOIN positions USING (group_name, topic, log_partition)
GROUP BY ALL
