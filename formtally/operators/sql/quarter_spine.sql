SELECT company_id, year(day) AS year, 'Q' || quarter(day) AS quarter
FROM (
    SELECT company_id,
           unnest(generate_series(date_trunc('quarter', min(period)), max(period), INTERVAL 3 MONTH))
               AS day
    FROM form_rows JOIN company USING (company_id)
    GROUP BY company_id
)
