SELECT form, date_trunc('week', submitted_at)::DATE AS week_start, count(*) AS row_count,
       count(*) FILTER (submitted_at::DATE - period > 180) AS stale_rows,
       min(period) AS oldest_period
FROM form_rows WHERE submitted_at IS NOT NULL
GROUP BY ALL
