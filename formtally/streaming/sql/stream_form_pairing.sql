SELECT company_id, year, quarter,
       min(submitted_at) FILTER (form = 'form_ra') AS ra_first_at,
       min(submitted_at) FILTER (form = 'form_oz') AS oz_first_at,
       CASE WHEN oz_first_at IS NULL THEN 'ra_only' WHEN ra_first_at IS NULL THEN 'oz_only'
            WHEN abs(epoch_us(ra_first_at) - epoch_us(oz_first_at)) <= 30 * 86400000000
            THEN 'together' ELSE 'apart' END AS status
FROM form_rows
WHERE form <> 'form_rcp' AND company_id IS NOT NULL AND submitted_at IS NOT NULL
  AND quarter IS NOT NULL
GROUP BY company_id, year, quarter
