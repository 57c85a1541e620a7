SELECT form, period, year, quarter, count(*) AS row_count FROM form_rows GROUP BY ALL
