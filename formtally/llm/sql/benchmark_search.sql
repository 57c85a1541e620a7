-- Every item scored against every document that shares a term with it, with no index.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, *
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL
        SELECT false, doc_id, text FROM documents
    )
),
counts AS (
    SELECT is_item, number, id, term, count(*) AS tf
    FROM (
        SELECT is_item, number, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
lengths AS (SELECT number, sum(tf) AS n FROM counts WHERE NOT is_item GROUP BY number),
postings AS (
    SELECT number, id AS doc_id, term,
           1000000000 * tf // (1000 * tf + 8 * (
               25 + 75 * n * (SELECT count(*) FROM lengths) // (SELECT sum(n) FROM lengths)
           )) AS impact
    FROM counts JOIN lengths USING (number)
),
weights AS (
    SELECT term,
           floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT
               AS weight
    FROM postings
    GROUP BY term
),
scores AS (
    SELECT items.number AS item, items.id AS item_id, postings.number, doc_id,
           sum(items.tf * weight * impact)::BIGINT AS score
    FROM counts AS items JOIN weights USING (term) JOIN postings USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id,
       row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
