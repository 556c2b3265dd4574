WITH sent AS (
    SELECT *, try(decode([h.header_value FOR h IN headers IF h.header_key = 'client'][-1])) AS client,
        CASE WHEN octet_length(payload) >= 5 AND starts_with(hex(payload), '00')
            THEN CAST('0x' || substr(hex(payload), 3, 8) AS BIGINT) END AS schema_id
    FROM (SELECT DISTINCT * FROM wire_messages)
)
SELECT topic, client, count(*) AS records,
    count(*) FILTER (record_key IS NULL) AS unkeyed,
    count(*) FILTER (payload IS NOT NULL AND schema_id IS NULL) AS unframed,
    count(*) FILTER (schema_id IS NOT NULL AND subject IS NULL) AS unknown_schema,
    count(*) FILTER (subject <> topic || '-value') AS foreign_schema
FROM sent
LEFT JOIN schema_versions USING (schema_id)
GROUP BY topic, client
