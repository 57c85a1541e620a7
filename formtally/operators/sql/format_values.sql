SELECT company_id, period, metric,
       regexp_replace(value::VARCHAR, '0$', '') AS dense_text,
       regexp_replace(value::VARCHAR, '(\.00|0)$', '') AS keyed_text,
       value::VARCHAR AS sparse_text
FROM facts WHERE catalog = 'B'
