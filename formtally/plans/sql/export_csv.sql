SELECT hash, coalesce(name, '') AS name, inn, year, quarter, metric,
       regexp_replace(value::VARCHAR, '(\.00|0)$', '') AS value
FROM observed
