WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM words
), windows AS (
    SELECT id AS item_id, len(ten) AS width, array_to_string(ten, ' ') AS run
    FROM ahead WHERE side = 'item' AND len(ten) = least(n_words, 10)
), runs AS (
    SELECT id, place, width, array_to_string(ten[:width], ' ') AS run
    FROM ahead, (SELECT DISTINCT width FROM windows) WHERE side = 'document'
), hits AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS place
    FROM runs JOIN windows USING (width, run)
), found AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE side = 'document'
