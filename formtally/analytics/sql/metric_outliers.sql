-- Two more decimal places keep both medians exact.
WITH centred AS (
    SELECT *, median(value::DECIMAL(38, 4)) OVER series AS middle, count(*) OVER series AS points
    FROM quarter_totals WHERE value IS NOT NULL AND form <> 'form_rcp'
    WINDOW series AS (PARTITION BY company_id, metric)
)
SELECT company_id, year, quarter, metric, value::DOUBLE AS value, middle::DOUBLE AS median_value,
       deviation::DOUBLE AS spread
FROM (
    SELECT *, median(abs(value - middle)) OVER (PARTITION BY company_id, metric) AS deviation
    FROM centred WHERE points >= 8
) series
WHERE deviation > 0 AND abs(series.value - middle) > 10 * deviation
