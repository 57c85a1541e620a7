SELECT hash, name, inn, year, quarter, metric, value::DOUBLE AS value
FROM dense_cells WHERE run = 'dense export'
