SELECT company_id, period, metric, value IS NULL AS filled, coalesce(value, 0)::DOUBLE AS value
FROM facts WHERE catalog = 'B'
