WITH listed AS (SELECT metric, position FROM metric_fields WHERE catalog = 'A'),
logs AS (
    SELECT company_id, year, metric, position, ln(1 + value::DOUBLE) AS x
    FROM year_totals JOIN listed USING (metric) WHERE value >= 0
),
fits AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS pairs,
           CASE WHEN pairs >= 3 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)
                THEN corr(a.x, b.x) END AS pearson
    FROM logs a JOIN logs b USING (company_id, year)
    WHERE a.position < b.position
    GROUP BY 1, 2
)
SELECT metric_a, metric_b, coalesce(pairs, 0) AS pair_count,
       CASE WHEN abs(pearson) < 1e-9 THEN 0 ELSE pearson END AS correlation
FROM (
    SELECT a.metric AS metric_a, b.metric AS metric_b
    FROM listed a JOIN listed b ON a.position < b.position
)
LEFT JOIN fits USING (metric_a, metric_b)
