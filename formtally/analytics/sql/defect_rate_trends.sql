SELECT company_id, points, CASE WHEN abs(b) < 1e-9 THEN 0 ELSE b END AS slope,
       CASE WHEN abs(a) < 1e-9 THEN 0 ELSE a END AS fitted_rate
FROM (
    SELECT company_id, count(*) AS points,
           regr_slope(1000 * d.value / i.value, time - (4 * 2025 + 3)) AS b,
           regr_intercept(1000 * d.value / i.value, time - (4 * 2025 + 3)) AS a
    FROM quarter_totals d JOIN quarter_totals i USING (company_id, year, time)
    WHERE d.metric = 'Track_Defects' AND i.metric = 'Manufactured_Items_Total'
      AND d.value >= 0 AND i.value > 0 AND year BETWEEN 2019 AND 2025
    GROUP BY company_id
)
WHERE points >= 6
