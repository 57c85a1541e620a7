SELECT company_id, period, count(*) AS row_count, sum(field13)::DOUBLE AS claims,
       sum(field3)::DOUBLE AS product_cost
FROM (SELECT DISTINCT * FROM form_ra)
GROUP BY ALL
