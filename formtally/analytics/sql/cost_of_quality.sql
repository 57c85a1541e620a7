SELECT *, CASE WHEN product_cost > 0 THEN quality_cost / product_cost END AS cost_share,
       CASE WHEN accepted_claims > 0 THEN repair_cost / accepted_claims END AS repair_per_claim
FROM (
    SELECT company_id, year,
           sum(value) FILTER (metric = 'Cost_Calculator')::DOUBLE AS quality_cost,
           sum(value) FILTER (metric = 'Post_Sale_Repair_Costs')::DOUBLE AS repair_cost,
           sum(value) FILTER (metric = 'Cost_Product')::DOUBLE AS product_cost,
           sum(value) FILTER (metric = 'Accepted_Claims')::DOUBLE AS accepted_claims
    FROM year_totals GROUP BY ALL
)
