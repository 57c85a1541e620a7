SELECT company_id, period, metric, value::DOUBLE AS value
FROM facts WHERE catalog = 'B' AND form = 'form_ra'
