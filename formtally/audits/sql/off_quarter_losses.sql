SELECT year, calendar_quarter AS quarter, metric,
       coalesce(sum(amount) FILTER (NOT lost), 0)::DOUBLE AS kept_total,
       coalesce(sum(amount) FILTER (lost), 0)::DOUBLE AS lost_total,
       count(DISTINCT company_id) FILTER (lost AND amount <> 0) AS companies_affected
FROM (
    SELECT company_id, year, metric, amount, 'Q' || quarter(period) AS calendar_quarter,
           quarter IS NULL AS lost
    FROM metric_entries JOIN company USING (company_id)
    WHERE catalog = 'A' AND form <> 'form_rcp' AND period IS NOT NULL
)
GROUP BY ALL HAVING bool_or(lost)
