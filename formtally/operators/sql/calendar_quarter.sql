SELECT company_id, year, 'Q' || ((month(period) + 2) // 3) AS quarter, count(*) AS row_count
FROM form_rows GROUP BY 1, 2, 3
