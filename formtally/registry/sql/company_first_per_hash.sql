SELECT hash, company_id, name, inn,
       count(DISTINCT company_id) OVER (PARTITION BY hash) AS candidates,
       count(DISTINCT inn) OVER (PARTITION BY hash) - 1 AS dropped_inns
FROM (SELECT DISTINCT form, company_id FROM form_rows)
JOIN company USING (company_id)
JOIN (SELECT inn, coalesce(hash, '') AS hash FROM last_entry) ON inn = number
QUALIFY row_number() OVER (
    PARTITION BY hash ORDER BY form <> 'form_ra', form <> 'form_oz', company_id) = 1
