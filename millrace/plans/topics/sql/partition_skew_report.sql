WITH key_counts AS (
    SELECT topic, log_partition, record_key, count(*) AS uses, sum(coalesce(octet_length(payload), 0)) AS size
    FROM (SELECT DISTINCT * FROM wire_messages)
    GROUP BY ALL
)
SELECT topic, log_partition, CAST(sum(uses) AS BIGINT) AS records,
    sum(uses) / sum(sum(uses)) OVER (PARTITION BY topic) AS topic_share,
    CAST(sum(size) AS BIGINT) AS payload_bytes, count(record_key) AS distinct_keys,
    first(record_key ORDER BY uses DESC, record_key) FILTER (record_key IS NOT NULL) AS top_key,
    coalesce(max(uses) FILTER (record_key IS NOT NULL), 0) AS top_key_records
FROM key_counts
GROUP BY topic, log_partition
