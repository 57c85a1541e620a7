SELECT company_id, form, period, submitted_at, name, inn
FROM form_rows JOIN companies ON id = company_id
