WITH RECURSIVE lineage(node, ancestors) AS (
    SELECT hash, [hash] FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT hash, list_append(ancestors, hash) FROM nodes JOIN lineage ON parent = node
)
SELECT hash, year, count(DISTINCT company_id) AS company_count,
       coalesce(sum(field13), 0)::DOUBLE AS claims,
       coalesce(sum(field5), 0)::DOUBLE AS defects,
       coalesce(sum(field8), 0)::DOUBLE AS items
FROM (SELECT node, unnest(ancestors) AS hash FROM lineage)
JOIN (
    SELECT inn, hash AS node FROM entry WHERE NOT blank_hash
    QUALIFY row_no = max(row_no) OVER (PARTITION BY inn)
) USING (node)
JOIN company ON number = inn JOIN form_rows USING (company_id)
WHERE form = 'form_ra' AND quarter IS NOT NULL AND hash IN (SELECT parent FROM nodes)
GROUP BY ALL
