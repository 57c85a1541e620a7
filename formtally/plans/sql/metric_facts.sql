SELECT company_id, period, metric, form, year, quarter, value::DOUBLE AS value
FROM facts WHERE catalog = 'A'
