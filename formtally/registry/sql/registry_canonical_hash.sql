SELECT line_no, file_name, CASE WHEN rewritten THEN number::VARCHAR ELSE hash END AS hash, inn,
       rewritten
FROM (
    SELECT *, bool_and(number IS NOT NULL) OVER (PARTITION BY file_name) AS rewritten
    FROM lines_by_name JOIN readings ON text = hash
)
WHERE status = 'ok'
