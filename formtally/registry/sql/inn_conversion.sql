SELECT company_id,
       CASE WHEN number IS NOT NULL THEN 'ok' WHEN blank THEN 'blank' ELSE 'malformed' END AS status,
       number AS strict_inn, lenient AS lenient_inn,
       number IS NOT NULL AND ltrim(trimmed, '+-') LIKE '0_%' AS zeros_lost
FROM company
