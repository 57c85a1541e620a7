SELECT company_id, period, hash, name, inn, year, quarter,
       sum(field13)::DOUBLE AS Cost_Calculator, sum(field7)::DOUBLE AS Post_Sale_Repair_Costs
FROM form_rows JOIN company USING (company_id) JOIN company_file ON inn = lenient
WHERE form = 'form_oz'
GROUP BY ALL
