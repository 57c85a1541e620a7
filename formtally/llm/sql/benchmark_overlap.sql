-- Every window of every item against every position of every document, without fingerprints.
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0
),
item_windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(words) - size + 2), lambda s: array_to_string(words[s:s + size - 1], ' ')
    )) AS phrase
    FROM item_words
),
doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2), lambda s: array_to_string(words[s:s + size - 1], ' ')
    )) AS phrase
    FROM doc_words, (SELECT DISTINCT size FROM item_words)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM doc_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
