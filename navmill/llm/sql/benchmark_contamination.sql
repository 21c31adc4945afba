WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT id AS item_id, width, array_to_string(words[place:place + width - 1], ' ') AS spelled
    FROM (
        SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS place
        FROM split WHERE is_item AND len(words) > 0
    )
),
upcoming AS (
    SELECT id, place,
        list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS words
    FROM (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split WHERE NOT is_item
    )
),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + width)) AS hit
        FROM (
            SELECT id, place, array_to_string(words[1:width], ' ') AS spelled
            FROM upcoming JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
        ) JOIN item_windows USING (spelled)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
