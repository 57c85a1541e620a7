SELECT position::BIGINT AS position, metric, form, count(amount) AS filled_rows
FROM metric_fields LEFT JOIN field_entries USING (form, field)
WHERE catalog = 'A'
GROUP BY ALL
