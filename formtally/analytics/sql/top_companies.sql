SELECT year, metric,
       row_number() OVER (PARTITION BY year, metric ORDER BY t.value DESC, company_id) AS place,
       company_id, hash, name, t.value::DOUBLE AS value,
       t.value / sum(t.value) OVER (PARTITION BY year, metric) AS share
FROM year_totals t JOIN loaded_company USING (company_id)
WHERE t.value > 0
QUALIFY place <= 10
