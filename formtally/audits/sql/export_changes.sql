SELECT hash, name, inn, year, quarter, metric,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'deleted' END
           AS action,
       count(*) FILTER (NOT is_new) AS old_records, count(*) FILTER (is_new) AS new_records,
       (sum(value) FILTER (NOT is_new))::DOUBLE AS old_value,
       (sum(value) FILTER (is_new))::DOUBLE AS new_value
FROM (SELECT *, false AS is_new FROM published_old UNION ALL SELECT *, true FROM published_new)
GROUP BY hash, name, inn, year, quarter, metric
HAVING list_sort(list(value) FILTER (NOT is_new)) IS DISTINCT FROM list_sort(list(value) FILTER (is_new))
