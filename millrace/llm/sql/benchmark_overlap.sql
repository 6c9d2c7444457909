WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
windows AS (
    SELECT id AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS start
        FROM texts WHERE is_item AND len(words) > 0
    )
),
passages AS (
    SELECT doc_id, width, start, array_to_string(ahead[:width], ' ') AS passage
    FROM (
        SELECT doc_id, start,
            list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (
            SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS start
            FROM texts WHERE NOT is_item
        )
    ), (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM passages JOIN windows USING (width, passage)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
