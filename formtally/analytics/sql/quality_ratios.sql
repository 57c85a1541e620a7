SELECT company_id, year, quarter,
       CASE WHEN sum(field6) > 0 THEN sum(field7) / sum(field6) END AS first_pass_yield,
       CASE WHEN sum(field13) > 0 THEN sum(field14) / sum(field13) END AS claim_acceptance,
       CASE WHEN sum(field8) > 0 THEN 1000 * sum(field5) / sum(field8) END AS defects_per_thousand,
       CASE WHEN sum(field12) > 0 THEN sum(field11) / sum(field12) END AS reliability_attainment
FROM form_rows JOIN company USING (company_id)
WHERE form = 'form_ra' AND quarter IS NOT NULL
GROUP BY ALL
