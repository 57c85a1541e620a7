SELECT form, company_id, period, year, quarter, metric, value::DOUBLE AS value
FROM facts WHERE catalog = 'B'
