WITH cases AS (
    SELECT year, ln(repairs) AS y, ln(claims) AS u, ln(cost / items) AS v
    FROM (
        SELECT year, sum(field7) FILTER (form = 'form_oz') AS repairs, sum(field14) AS claims,
               sum(field3) AS cost, sum(field8) AS items
        FROM form_rows JOIN company USING (company_id)
        WHERE form <> 'form_rcp' AND quarter IS NOT NULL
        GROUP BY company_id, year, quarter
    )
    WHERE repairs > 0 AND claims > 0 AND cost > 0 AND items > 0
),
-- Each weight is the simple slope on what the other predictor leaves unexplained.
residuals AS (
    SELECT *, u - v * regr_slope(u, v) OVER (PARTITION BY year) AS u_alone,
           v - u * regr_slope(v, u) OVER (PARTITION BY year) AS v_alone
    FROM cases
    WHERE year IN (
        SELECT year FROM cases GROUP BY year
        HAVING count(*) >= 10 AND min(y) < max(y) AND least(var_pop(u), var_pop(v)) > 1e-20
           AND 1 - corr(u, v) ^ 2 > 1e-12
    )
),
fits AS (
    SELECT *, regr_slope(y, u_alone) OVER (PARTITION BY year) AS b,
           regr_slope(y, v_alone) OVER (PARTITION BY year) AS c
    FROM residuals
)
SELECT year, count(*) AS cases, avg(y - b * u - c * v) AS intercept, max(b) AS claims_weight,
       max(c) AS unit_cost_weight, 1 - var_pop(y - b * u - c * v) / var_pop(y) AS r_squared
FROM fits GROUP BY year
