SELECT company_id, year, quarter, metric, hash, earlier::DOUBLE AS old_value,
       later::DOUBLE AS new_value, (later - earlier)::DOUBLE AS difference, first_filed
FROM (
    SELECT company_id, year, quarter, metric, hash,
           coalesce(sum(amount) FILTER (seen), 0) AS earlier, coalesce(sum(amount), 0) AS later,
           NOT bool_or(seen) AS first_filed
    FROM (
        SELECT *, submitted_at IS NULL OR submitted_at < DATE '2025-03-01' AS seen FROM metric_entries
    )
    JOIN loaded_company USING (company_id)
    WHERE catalog = 'A' AND period < DATE '2025-01-01' AND quarter IS NOT NULL
    GROUP BY ALL
)
WHERE earlier <> later
