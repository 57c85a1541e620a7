WITH RECURSIVE below(hash, root_hash, depth) AS (
    SELECT hash, hash, 0::BIGINT FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT nodes.hash, root_hash, depth + 1 FROM nodes JOIN below ON nodes.parent = below.hash
)
SELECT hash, root_hash, depth, depth IS NULL AS looped FROM nodes LEFT JOIN below USING (hash)
