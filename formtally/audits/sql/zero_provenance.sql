WITH totals AS (
    SELECT company_id, year, quarter, metric, sum(value) AS value
    FROM run_facts SEMI JOIN loaded_company USING (company_id)
    WHERE run = 'dense export'
    GROUP BY ALL
)
SELECT year, quarter, metric,
       count(*) FILTER (value <> 0) AS nonzero_count,
       count(*) FILTER (value = 0) AS zero_count,
       count(company_id) - count(value) AS null_count,
       (SELECT count(DISTINCT company_id) FROM totals) - count(company_id) AS missing_count
FROM run_cells LEFT JOIN totals USING (year, quarter, metric)
WHERE run = 'dense export'
GROUP BY year, quarter, metric
