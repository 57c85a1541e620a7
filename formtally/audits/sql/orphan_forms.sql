SELECT company_id,
       count(*) FILTER (form = 'form_ra') AS ra_rows,
       count(*) FILTER (form = 'form_oz') AS oz_rows,
       count(*) FILTER (form = 'form_rcp') AS rcp_rows,
       min(period) AS first_period, max(period) AS last_period,
       max(submitted_at) AS last_submitted_at
FROM form_rows ANTI JOIN companies ON id = company_id
GROUP BY company_id
