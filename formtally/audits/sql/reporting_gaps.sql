WITH filed AS (
    SELECT DISTINCT form, company_id, time FROM quarter_totals
    WHERE form <> 'form_rcp' AND year BETWEEN 2019 AND 2025
),
unfiled AS (
    SELECT form, company_id, unnest(range(min(time), 4 * 2026)) AS time FROM filed GROUP BY 1, 2
    EXCEPT SELECT * FROM filed
)
SELECT form, company_id, min(time) // 4 AS year, 'Q' || (min(time) % 4 + 1) AS quarter,
       count(*) AS missing_quarters, max(time) = 4 * 2026 - 1 AS still_open
FROM (
    SELECT *, time - row_number() OVER (PARTITION BY form, company_id ORDER BY time) AS gap
    FROM unfiled
)
GROUP BY form, company_id, gap
