SELECT company_id, period,
       sum(field162)::DOUBLE AS track_Usage_Defects,
       sum(field161)::DOUBLE AS track_Factory_Defects,
       (coalesce(sum(field162), 0) + coalesce(sum(field161), 0))::DOUBLE AS Track_Defects
FROM form_ra JOIN companies ON id = company_id
GROUP BY ALL
