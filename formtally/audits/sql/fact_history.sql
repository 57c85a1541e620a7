WITH figures AS (
    SELECT DISTINCT company_id, period, submitted_at,
           sum(field13) OVER (PARTITION BY company_id, period ORDER BY submitted_at) AS figure
    FROM form_ra JOIN companies ON id = company_id
    WHERE period IS NOT NULL AND submitted_at IS NOT NULL AND field13 IS NOT NULL
),
starts AS (
    SELECT * FROM figures
    QUALIFY figure IS DISTINCT FROM
            lag(figure) OVER (PARTITION BY company_id, period ORDER BY submitted_at)
)
SELECT company_id, period, row_number() OVER fact AS version, figure::DOUBLE AS claims,
       submitted_at AS valid_from, lead(submitted_at) OVER fact AS valid_to
FROM starts
WINDOW fact AS (PARTITION BY company_id, period ORDER BY submitted_at)
