SELECT hash, inn, company_id, period, metric, value::DOUBLE AS value
FROM facts JOIN company USING (company_id)
JOIN (SELECT DISTINCT hash, inn FROM entry) ON inn = number
WHERE catalog = 'A'
