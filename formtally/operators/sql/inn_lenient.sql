SELECT 'companies' AS table_name, company_id AS ref_id, inn_text, lenient AS inn FROM company
UNION ALL SELECT 'registry', row_no, inn_text, lenient FROM entry
