SELECT row_no, 'repeated_inn' AS rule, inn, min(row_no) OVER (PARTITION BY inn) AS first_row_no
FROM entry WHERE inn IS NOT NULL QUALIFY row_no > first_row_no
UNION ALL SELECT row_no, 'blank_inn', inn, NULL FROM entry WHERE blank_inn
UNION ALL SELECT row_no, 'bad_inn', inn, NULL FROM entry WHERE NOT blank_inn AND inn IS NULL
UNION ALL SELECT row_no, 'missing_hash', inn, NULL FROM entry WHERE hash IS NULL OR hash = ''
UNION ALL SELECT row_no, 'long_hash', inn, NULL FROM entry WHERE length(hash) > 255
