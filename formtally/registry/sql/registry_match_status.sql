SELECT inn, count(DISTINCT company_id) AS company_count, count(DISTINCT name) AS name_count,
       count(row_no) AS registry_rows, count(DISTINCT hash) AS hash_count, count(form) AS form_rows,
       CASE WHEN company_count = 0 THEN 'registry_only' WHEN registry_rows = 0 THEN 'unregistered'
            WHEN count(form) = 0 THEN 'no_forms' ELSE 'matched' END AS status
FROM (
    SELECT number AS inn, company_id, name, form FROM company LEFT JOIN form_rows USING (company_id)
    UNION ALL BY NAME SELECT inn, row_no, hash FROM entry
)
WHERE inn IS NOT NULL
GROUP BY inn
