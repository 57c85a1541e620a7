SELECT year, quarter, metric, dense_rows, keyed_rows, sparse_rows, dense::DOUBLE AS dense_total,
       keyed::DOUBLE AS keyed_total, sparse::DOUBLE AS sparse_total,
       dense = keyed AND dense = sparse AS agrees
FROM (
    SELECT year, quarter, metric,
           count(*) FILTER (run = 'dense export') AS dense_rows,
           count(*) FILTER (run = 'keyed export') AS keyed_rows,
           count(*) FILTER (run IS NULL) AS sparse_rows,
           coalesce(sum(value) FILTER (run = 'dense export'), 0) AS dense,
           coalesce(sum(value) FILTER (run = 'keyed export'), 0) AS keyed,
           coalesce(sum(value) FILTER (run IS NULL), 0) AS sparse
    FROM (
        SELECT * FROM dense_cells WHERE run = 'dense export'
        UNION ALL BY NAME SELECT * FROM keyed_cells WHERE run = 'keyed export'
        UNION ALL BY NAME SELECT * FROM observed_by_file
    )
    WHERE year BETWEEN 2022 AND 2025
    GROUP BY ALL
)
