SELECT inn, year, quarter, metric, hash, coalesce(sum(value), 0)::DOUBLE AS value
FROM quarter_totals JOIN loaded_company USING (company_id)
GROUP BY ALL
