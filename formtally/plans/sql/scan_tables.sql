SELECT form AS table_name, year, count(*) AS row_count, count(DISTINCT company_id) AS id_count,
       coalesce(sum(list_sum(all_values)), 0)::DOUBLE AS field_total
FROM (
    SELECT form, year, company_id, all_values FROM form_rows
    UNION ALL SELECT 'companies', NULL, id, NULL FROM companies
)
GROUP BY ALL
