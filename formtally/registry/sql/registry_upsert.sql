SELECT inn, old_hash, new_hash,
       CASE WHEN old_hash IS NULL THEN 'inserted' WHEN new_hash IS NULL THEN 'deleted'
            WHEN old_hash = new_hash THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT inn, hash AS old_hash FROM company_file)
FULL JOIN (
    SELECT inn, hash AS new_hash FROM entry WHERE inn IS NOT NULL AND length(hash) BETWEEN 1 AND 255
    QUALIFY row_no = max(row_no) OVER (PARTITION BY inn)
) USING (inn)
