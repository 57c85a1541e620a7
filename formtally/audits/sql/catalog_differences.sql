SELECT company_id, year, metric, a::DOUBLE AS value_a, b::DOUBLE AS value_b,
       (b - a)::DOUBLE AS difference
FROM (
    SELECT company_id, year, metric,
           coalesce(sum(value) FILTER (catalog = 'A'), 0) AS a,
           coalesce(sum(value) FILTER (catalog = 'B'), 0) AS b
    FROM facts
    WHERE year IS NOT NULL AND quarter IS NOT NULL
      AND metric IN (SELECT metric FROM metric_fields WHERE catalog = 'A')
    GROUP BY ALL
)
WHERE a <> b
