SELECT form, company_id, period, submitted_at,
       coalesce(list_sum(all_values), 0)::DOUBLE AS field_total
FROM form_rows WHERE period >= DATE '2019-03-01' AND period < DATE '2025-12-01'
