SELECT company_id, name, lenient AS inn, loaded.hash AS old_hash, incoming.hash AS new_hash,
       count(*) AS form_rows,
       CASE WHEN loaded.hash IS NULL THEN 'enters' WHEN incoming.hash IS NULL THEN 'leaves'
            ELSE 'changes_hash' END AS effect
FROM form_rows JOIN company USING (company_id)
LEFT JOIN company_file loaded ON loaded.inn = lenient
LEFT JOIN (
    SELECT inn, arg_max(hash, row_no) AS hash FROM entry WHERE length(hash) BETWEEN 1 AND 255
    GROUP BY inn
) incoming ON incoming.inn = lenient
WHERE loaded.hash IS DISTINCT FROM incoming.hash
GROUP BY ALL
