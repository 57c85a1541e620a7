SELECT DISTINCT hash, name, inn, cell.year, cell.quarter, metric
FROM (
    SELECT DISTINCT company_id, 'dense report' AS run
    FROM form_rows WHERE period >= DATE '2024-03-01' AND period < DATE '2024-06-01'
)
JOIN company USING (company_id) JOIN entry ON inn = number JOIN run_cells cell USING (run)
