SELECT hash, name, inn,
       (list_position(['form_ra', 'form_oz', 'form_rcp'], form) - 1)::BIGINT AS first_form,
       company_id AS first_company_id
FROM (SELECT DISTINCT form, company_id FROM form_rows)
JOIN company USING (company_id) JOIN entry ON inn = number
QUALIFY row_number() OVER (PARTITION BY hash, name, inn ORDER BY first_form, company_id) = 1
