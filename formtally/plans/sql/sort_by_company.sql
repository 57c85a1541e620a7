SELECT hash, name, inn, year, quarter, metric, value::DOUBLE AS value
FROM observed
ORDER BY company_id, year NULLS FIRST, quarter NULLS FIRST, lower(metric)
