SELECT inn, year, quarter, metric, count(*) AS fact_count,
       max(company_id) FILTER (place = 1) AS winner_company_id,
       max(amount) FILTER (place = 1)::DOUBLE AS value,
       coalesce(sum(amount) FILTER (place > 1), 0)::DOUBLE AS discarded_total
FROM (
    SELECT number AS inn, year, quarter, metric, company_id, value AS amount,
           row_number() OVER (
               PARTITION BY number, year, quarter, metric ORDER BY company_id DESC, period DESC
           ) AS place
    FROM facts JOIN company USING (company_id)
    WHERE catalog = 'B' AND year IS NOT NULL AND quarter IS NOT NULL
      AND name IS NOT NULL AND number IS NOT NULL
)
GROUP BY ALL HAVING count(*) > 1
