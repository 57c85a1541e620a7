SELECT form, year, quarter, len(lags) AS row_count,
       lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(9 * len(lags) + 9) // 10] AS p90_lag,
       lags[-1] AS max_lag,
       len([lag FOR lag IN lags IF lag > 90]) AS late_rows
FROM (
    SELECT form, year, 'Q' || quarter(period) AS quarter,
           list_sort(list(submitted_at::DATE - last_day(make_date(year, 3 * quarter(period), 1))))
               AS lags
    FROM form_rows WHERE period IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY 1, 2, 3
)
