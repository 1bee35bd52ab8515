WITH texts AS (
    SELECT doc_id, item_id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), runs AS (
    SELECT doc_id, item_id, width, start, list(word) OVER (
        PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM (
        SELECT doc_id, item_id, number, least(len(words), 10) AS width, unnest(words) AS word,
               generate_subscripts(words, 1) AS start
        FROM texts
    )
), windows AS (
    SELECT item_id, width, run FROM runs WHERE doc_id IS NULL AND len(run) = width
), occurrences AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM (
        SELECT doc_id, start, run[:each.width] AS run
        FROM runs, (SELECT DISTINCT width FROM windows) AS each
    ) JOIN windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id::TEXT)) AS ids
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
