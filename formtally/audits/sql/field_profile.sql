SELECT form, 'field' || field AS field, year, count(*) AS row_count,
       count(*) - count(amount) AS null_count,
       count(*) FILTER (amount = 0) AS zero_count,
       count(*) FILTER (amount < 0) AS negative_count,
       min(amount)::DOUBLE AS min_value, max(amount)::DOUBLE AS max_value,
       sum(amount)::DOUBLE AS total
FROM field_entries SEMI JOIN (SELECT * FROM metric_fields WHERE field > 0) USING (form, field)
GROUP BY 1, 2, 3
