SELECT company_id, year, quarter, metric,
       (sum(value) OVER (PARTITION BY company_id, metric, year ORDER BY time))::DOUBLE AS year_to_date,
       (sum(value) OVER last_four)::DOUBLE AS trailing_total,
       count(*) OVER last_four AS trailing_quarters
FROM quarter_totals WHERE value IS NOT NULL AND form <> 'form_rcp'
WINDOW last_four AS (PARTITION BY company_id, metric ORDER BY time RANGE 3 PRECEDING)
