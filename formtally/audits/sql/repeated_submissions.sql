SELECT form, company_id, period, count(*) AS row_count,
       count(*) FILTER (copy_no > 1) AS exact_repeats,
       count(*) FILTER (copy_no = 1) - count(*) FILTER (content_no = 1) AS resends,
       coalesce(sum(headline) FILTER (content_no > 1), 0)::DOUBLE AS excess
FROM (
    SELECT form, company_id, period, CASE WHEN form = 'form_rcp' THEN field2 ELSE field13 END AS headline,
           row_number() OVER (PARTITION BY form, company_id, period, all_values) AS content_no,
           row_number() OVER (PARTITION BY form, company_id, period, all_values, submitted_at) AS copy_no
    FROM form_rows
)
GROUP BY ALL HAVING max(content_no) > 1
