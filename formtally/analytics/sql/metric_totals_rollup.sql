SELECT CASE grouping(year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       metric, year, quarter, sum(value)::DOUBLE AS total,
       count(DISTINCT company_id) AS company_count
FROM quarter_totals JOIN loaded_company USING (company_id)
WHERE value IS NOT NULL
GROUP BY metric, ROLLUP (year, quarter)
