SELECT t.company_id, t.year, t.quarter, t.metric, t.value::DOUBLE AS value,
       (t.value - q.value)::DOUBLE AS quarter_change, (t.value - y.value)::DOUBLE AS year_change,
       CASE WHEN y.value > 0 THEN (t.value - y.value) / y.value END AS year_growth
FROM quarter_totals t
LEFT JOIN quarter_totals q
    ON q.company_id = t.company_id AND q.metric = t.metric AND q.time = t.time - 1
LEFT JOIN quarter_totals y
    ON y.company_id = t.company_id AND y.metric = t.metric AND y.time = t.time - 4
WHERE t.value IS NOT NULL
