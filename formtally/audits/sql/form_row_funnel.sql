SELECT form, outcome, count(*) AS row_count, count(DISTINCT company_id) AS id_count,
       count(*) / sum(count(*)) OVER (PARTITION BY form) AS share
FROM (
    SELECT form, form_rows.company_id,
           CASE WHEN period IS NULL THEN 'no_period'
                WHEN period < DATE '2019-03-01' OR period >= DATE '2025-12-01' THEN 'out_of_range'
                WHEN company.company_id IS NULL THEN 'unknown_company'
                WHEN number IS NULL THEN 'bad_inn'
                WHEN number NOT IN (SELECT inn FROM last_entry) THEN 'unregistered'
                WHEN quarter IS NULL THEN 'unlabelled'
                ELSE 'reported' END AS outcome
    FROM form_rows LEFT JOIN company ON company.company_id = form_rows.company_id
)
GROUP BY form, outcome
