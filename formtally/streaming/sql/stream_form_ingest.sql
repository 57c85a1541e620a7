SELECT form,
       CASE WHEN id IS NULL THEN 'unknown_company' WHEN period IS NULL THEN 'no_period'
            WHEN quarter IS NULL THEN 'off_quarter' ELSE 'accepted' END AS status,
       year, count(*) AS row_count, coalesce(sum(list_sum(all_values)), 0)::DOUBLE AS field_total
FROM form_rows LEFT JOIN companies ON id = company_id
GROUP BY ALL
