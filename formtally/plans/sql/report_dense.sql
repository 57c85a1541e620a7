SELECT hash, name, inn, year, quarter, metric, coalesce(value, 0)::DOUBLE AS value
FROM dense_cells WHERE run = 'dense report'
