SELECT company_id, year(period) AS year, 'Q4' AS quarter, name, inn,
       sum(field10)::DOUBLE AS Contracts_Realize,
       sum(field2)::DOUBLE AS Cost_Product,
       sum(field131)::DOUBLE AS Fake_Product_Incidents_Counter,
       sum(field8)::DOUBLE AS One_Time_Restored_Count,
       sum(field1)::DOUBLE AS Product_Defect_Fatality_Monitor,
       sum(field7)::DOUBLE AS Products_Requiring_Restoration
FROM form_rcp JOIN companies ON id = company_id
WHERE period >= DATE '2019-03-01' AND period < DATE '2025-12-01'
GROUP BY ALL
