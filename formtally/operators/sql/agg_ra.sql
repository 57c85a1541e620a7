SELECT company_id, period, name, inn_text AS inn, year, quarter,
       max(value) FILTER (position = 1)::DOUBLE AS Claims_count,
       max(value) FILTER (position = 2)::DOUBLE AS Cost_Product,
       max(value) FILTER (position = 3)::DOUBLE AS Incoming_SON_Tracker,
       max(value) FILTER (position = 4)::DOUBLE AS Suspension_Tracker,
       max(value) FILTER (position = 5)::DOUBLE AS track_Usage_Defects,
       max(value) FILTER (position = 6)::DOUBLE AS track_Factory_Defects,
       max(value) FILTER (position = 7)::DOUBLE AS Track_Defects,
       max(value) FILTER (position = 8)::DOUBLE AS Post_Sale_Repair_Costs,
       max(value) FILTER (position = 9)::DOUBLE AS Accepted_Claims,
       max(value) FILTER (position = 10)::DOUBLE AS Construction_Defects_Total,
       max(value) FILTER (position = 11)::DOUBLE AS Factory_Defects_Total,
       max(value) FILTER (position = 12)::DOUBLE AS Usage_Defects_Total,
       max(value) FILTER (position = 13)::DOUBLE AS Factory_PKI_Defect_Total,
       max(value) FILTER (position = 14)::DOUBLE AS Usage_PKI_Defect_Total,
       max(value) FILTER (position = 15)::DOUBLE AS Unknown_Defects_Total,
       max(value) FILTER (position = 16)::DOUBLE AS False_Defects_Total,
       max(value) FILTER (position = 17)::DOUBLE AS Other_Defect_Total,
       max(value) FILTER (position = 18)::DOUBLE AS Deviation_From_CD_TD_Total,
       max(value) FILTER (position = 19)::DOUBLE AS Warranty_Product,
       max(value) FILTER (position = 20)::DOUBLE AS Presented_Product_Count,
       max(value) FILTER (position = 21)::DOUBLE AS First_Pass_Accepted_Count,
       max(value) FILTER (position = 22)::DOUBLE AS Manufactured_Items_Total,
       max(value) FILTER (position = 23)::DOUBLE AS Deviation_Approvals_Count,
       max(value) FILTER (position = 24)::DOUBLE AS Target_Reliability_Metrics,
       max(value) FILTER (position = 25)::DOUBLE AS Achieved_Reliability_Metrics,
       max(value) FILTER (position = 26)::DOUBLE AS Mean_Time_To_Restoration
FROM facts JOIN company USING (company_id) JOIN metric_fields USING (catalog, form, metric)
WHERE catalog = 'B' AND form = 'form_ra'
GROUP BY ALL
