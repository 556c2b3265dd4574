WITH framed AS (
    SELECT topic, CAST(timezone('UTC', log_time) AS DATE) AS log_date,
        CAST('0x' || substr(hex(payload), 3, 8) AS BIGINT) AS schema_id, count(*) AS records
    FROM (SELECT DISTINCT * FROM wire_messages)
    WHERE octet_length(payload) >= 5 AND starts_with(hex(payload), '00')
    GROUP BY ALL
)
SELECT topic, log_date, schema_id, subject, version_no,
    CASE
        WHEN subject IS NULL THEN 'unknown'
        WHEN subject <> topic || '-value' THEN 'foreign'
        WHEN version_no = (SELECT max(version_no) FROM schema_versions WHERE subject = v.subject) THEN 'latest'
        ELSE 'outdated'
    END AS standing,
    records, records / sum(records) OVER (PARTITION BY topic, log_date) AS day_share
FROM framed
LEFT JOIN schema_versions v USING (schema_id)
