SELECT company_id, year, value::DOUBLE AS claims, place, so_far / whole AS cumulative_share,
       CASE WHEN 5 * (so_far - value) < 4 * whole THEN 'A'
            WHEN 20 * (so_far - value) < 19 * whole THEN 'B' ELSE 'C' END AS tier
FROM (
    SELECT *, row_number() OVER ranking AS place, sum(value) OVER ranking AS so_far,
           sum(value) OVER (PARTITION BY year) AS whole
    FROM year_totals WHERE metric = 'Claims_count' AND value > 0
    WINDOW ranking AS (PARTITION BY year ORDER BY value DESC, company_id)
)
