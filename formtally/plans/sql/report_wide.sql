SELECT hash, year, quarter, count(DISTINCT company_id) AS company_count,
       coalesce(sum(value) FILTER (position = 1), 0)::DOUBLE AS Accepted_Claims,
       coalesce(sum(value) FILTER (position = 2), 0)::DOUBLE AS Achieved_Reliability_Metrics,
       coalesce(sum(value) FILTER (position = 3), 0)::DOUBLE AS Claims_count,
       coalesce(sum(value) FILTER (position = 4), 0)::DOUBLE AS Construction_Defects_Total,
       coalesce(sum(value) FILTER (position = 5), 0)::DOUBLE AS Contract_Quality_Failure_Tracker,
       coalesce(sum(value) FILTER (position = 6), 0)::DOUBLE AS Deviation_Approvals_Count,
       coalesce(sum(value) FILTER (position = 7), 0)::DOUBLE AS Factory_Defects_Total,
       coalesce(sum(value) FILTER (position = 8), 0)::DOUBLE AS Factory_PKI_Defect_Total,
       coalesce(sum(value) FILTER (position = 9), 0)::DOUBLE AS False_Defects_Total,
       coalesce(sum(value) FILTER (position = 10), 0)::DOUBLE AS First_Pass_Accepted_Count,
       coalesce(sum(value) FILTER (position = 11), 0)::DOUBLE AS Manufactured_Items_Total,
       coalesce(sum(value) FILTER (position = 12), 0)::DOUBLE AS Mean_Time_To_Restoration,
       coalesce(sum(value) FILTER (position = 13), 0)::DOUBLE AS Other_Defect_Total,
       coalesce(sum(value) FILTER (position = 14), 0)::DOUBLE AS Presented_Product_Count,
       coalesce(sum(value) FILTER (position = 15), 0)::DOUBLE AS Suspension_Tracker,
       coalesce(sum(value) FILTER (position = 16), 0)::DOUBLE AS Target_Reliability_Metrics,
       coalesce(sum(value) FILTER (position = 17), 0)::DOUBLE AS Track_Defects,
       coalesce(sum(value) FILTER (position = 18), 0)::DOUBLE AS track_Factory_Defects,
       coalesce(sum(value) FILTER (position = 19), 0)::DOUBLE AS track_Usage_Defects,
       coalesce(sum(value) FILTER (position = 20), 0)::DOUBLE AS Unknown_Defects_Total,
       coalesce(sum(value) FILTER (position = 21), 0)::DOUBLE AS Usage_Defects_Total,
       coalesce(sum(value) FILTER (position = 22), 0)::DOUBLE AS Usage_PKI_Defect_Total,
       coalesce(sum(value) FILTER (position = 23), 0)::DOUBLE AS Warranty_Product,
       coalesce(sum(value) FILTER (position = 24), 0)::DOUBLE AS Cost_Calculator,
       coalesce(sum(value) FILTER (position = 25), 0)::DOUBLE AS Post_Sale_Repair_Costs,
       coalesce(sum(value) FILTER (position = 26), 0)::DOUBLE AS Contracts_Realize,
       coalesce(sum(value) FILTER (position = 27), 0)::DOUBLE AS Cost_Product,
       coalesce(sum(value) FILTER (position = 28), 0)::DOUBLE AS Fake_Product_Incidents_Counter,
       coalesce(sum(value) FILTER (position = 29), 0)::DOUBLE AS One_Time_Restored_Count,
       coalesce(sum(value) FILTER (position = 30), 0)::DOUBLE AS Product_Defect_Fatality_Monitor,
       coalesce(sum(value) FILTER (position = 31), 0)::DOUBLE AS Products_Requiring_Restoration
FROM quarter_totals JOIN loaded_company USING (company_id) JOIN metric_fields USING (metric)
WHERE catalog = 'A'
GROUP BY ALL
