SELECT hash, name, inn, count(DISTINCT company_id) AS company_count, count(*) AS form_rows
FROM form_rows JOIN company USING (company_id)
JOIN (SELECT DISTINCT hash, inn FROM entry) ON inn = number
WHERE period >= DATE '2019-03-01' AND period < DATE '2025-12-01'
GROUP BY ALL
