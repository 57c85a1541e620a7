WITH filed AS (
    SELECT form, company_id, period, quarter, name, number
    FROM form_rows JOIN company USING (company_id)
)
SELECT table_name, ref_id, rule, count(*) AS row_count
FROM (
    SELECT 'companies', company_id, 'bad_inn' FROM filed WHERE number IS NULL
    UNION ALL SELECT 'companies', company_id, 'null_name' FROM filed WHERE name IS NULL
    UNION ALL SELECT form, company_id, 'no_period' FROM filed WHERE period IS NULL
    UNION ALL SELECT form, company_id, 'off_quarter' FROM filed
              WHERE period IS NOT NULL AND quarter IS NULL
    UNION ALL SELECT 'registry', row_no, 'bad_inn' FROM entry WHERE inn IS NULL AND NOT blank_inn
) blockers(table_name, ref_id, rule)
GROUP BY ALL
