WITH RECURSIVE
ties AS (
    SELECT row_no, min(row_no) OVER (PARTITION BY hash) AS other FROM entry WHERE NOT blank_hash
    UNION SELECT row_no, min(row_no) OVER (PARTITION BY inn) FROM entry WHERE inn IS NOT NULL
),
links AS (SELECT row_no, other FROM ties UNION SELECT other, row_no FROM ties),
reached(row_no, origin) AS (
    SELECT row_no, row_no FROM entry WHERE row_no NOT IN (SELECT row_no FROM links WHERE other < row_no)
    UNION
    SELECT other, origin FROM reached JOIN links USING (row_no) WHERE other > origin
)
SELECT row_no, cluster_id, count(*) OVER cluster AS cluster_rows,
       count(DISTINCT CASE WHEN NOT blank_hash THEN hash END) OVER cluster AS hash_count,
       count(DISTINCT inn) OVER cluster AS inn_count
FROM entry JOIN (SELECT row_no, min(origin) AS cluster_id FROM reached GROUP BY row_no) USING (row_no)
WINDOW cluster AS (PARTITION BY cluster_id)
