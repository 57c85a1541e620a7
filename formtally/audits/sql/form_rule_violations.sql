SELECT form, company_id, period, rule, count(*) AS row_count
FROM (
    SELECT form, company_id, period, unnest([
        CASE WHEN form = 'form_ra' AND field14 > field13 THEN 'accepted_over_claims' END,
        CASE WHEN form = 'form_ra' AND field7 > field6 THEN 'passed_over_presented' END,
        CASE WHEN form = 'form_ra' AND field11 > field12 THEN 'achieved_over_target' END,
        CASE WHEN form = 'form_rcp' AND field8 > field7 THEN 'restored_over_required' END,
        CASE WHEN list_min(all_values) < 0 THEN 'negative_value' END,
        CASE WHEN list_count(all_values) = 0 THEN 'empty_form' END
    ]) AS rule
    FROM form_rows
)
WHERE rule IS NOT NULL
GROUP BY ALL
