SELECT hash, name, inn, year, quarter, metric, value::DOUBLE AS value,
       rank() OVER (ORDER BY company_id, year NULLS FIRST, quarter NULLS FIRST, lower(metric))
           AS position
FROM observed
