WITH causes AS (
    SELECT company_id, year, metric, CASE WHEN value > 0 THEN value ELSE 0 END AS amount,
           list_position([
               'Construction_Defects_Total', 'Factory_Defects_Total', 'Factory_PKI_Defect_Total',
               'Usage_PKI_Defect_Total', 'Usage_Defects_Total', 'Unknown_Defects_Total',
               'Other_Defect_Total', 'False_Defects_Total'
           ], metric) AS position
    FROM year_totals
),
leaders AS (
    SELECT company_id, year, sum(amount)::DOUBLE AS defects,
           first(metric ORDER BY amount DESC, position) AS main_cause,
           max(amount) / nullif(sum(amount), 0) AS main_share
    FROM causes WHERE position IS NOT NULL
    GROUP BY ALL HAVING sum(amount) > 0
)
SELECT this.*, earlier.main_cause AS previous_cause
FROM leaders this
LEFT JOIN leaders earlier ON earlier.company_id = this.company_id AND earlier.year = this.year - 1
