WITH places AS (
    SELECT hash, name, inn, count(*) AS n, count(*) FILTER (value IS NULL) AS empty,
           coalesce(
               year BETWEEN 2023 AND 2025 AND quarter IN ('Q1', 'Q2', 'Q3', 'Q4')
               AND metric IN (SELECT metric FROM metric_fields WHERE catalog = 'A'), false
           ) AS in_grid
    FROM published_new GROUP BY hash, name, inn, year, quarter, metric
)
SELECT hash, name, inn, sum(n)::BIGINT AS records,
       coalesce(sum(n) FILTER (NOT in_grid), 0)::BIGINT AS stray_records,
       coalesce(sum(empty) FILTER (in_grid), 0)::BIGINT AS null_values,
       372 - count(*) FILTER (in_grid) AS missing_cells,
       count(*) FILTER (in_grid AND n > 1) AS repeated_cells,
       stray_records = 0 AND null_values = 0 AND missing_cells = 0 AS complete
FROM places GROUP BY hash, name, inn
