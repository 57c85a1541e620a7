SELECT hash, name, inn, year, quarter, metric, value::DOUBLE AS value
FROM keyed_cells WHERE run = 'keyed export'
