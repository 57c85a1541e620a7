SELECT line_no, file_name,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_no > min(line_no) OVER (PARTITION BY file_name, inn, fault) THEN 'repeated_inn'
            ELSE 'loaded' END AS status,
       hash, inn
FROM (
    SELECT line_no, file_name,
           CASE WHEN len(fields) = 6 THEN fields[2] END AS hash,
           CASE WHEN len(fields) = 6 THEN number END AS inn,
           CASE WHEN len(fields) IS DISTINCT FROM 6 THEN 'bad_line'
                WHEN number IS NULL THEN 'bad_inn'
                WHEN length(fields[2]) NOT BETWEEN 1 AND 255 THEN 'bad_hash' END AS fault
    FROM delivery_lines LEFT JOIN readings ON readings.text = fields[6]
    WHERE NOT is_header
)
