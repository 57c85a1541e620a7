-- Definitions shared by all statements. A statement pays only for the ones that it uses.
WITH
-- Catalog, form, metric name, field number and position of every metric. The defect total of
-- catalog B has no field of its own and is given the number 0.
metric_fields(catalog, form, metric, field, position) AS (VALUES
    ('A', 'form_ra', 'Accepted_Claims', 14, 1),
    ('A', 'form_ra', 'Achieved_Reliability_Metrics', 11, 2),
    ('A', 'form_ra', 'Claims_count', 13, 3),
    ('A', 'form_ra', 'Construction_Defects_Total', 18, 4),
    ('A', 'form_ra', 'Contract_Quality_Failure_Tracker', 9, 5),
    ('A', 'form_ra', 'Deviation_Approvals_Count', 9, 6),
    ('A', 'form_ra', 'Factory_Defects_Total', 19, 7),
    ('A', 'form_ra', 'Factory_PKI_Defect_Total', 20, 8),
    ('A', 'form_ra', 'False_Defects_Total', 341, 9),
    ('A', 'form_ra', 'First_Pass_Accepted_Count', 7, 10),
    ('A', 'form_ra', 'Manufactured_Items_Total', 8, 11),
    ('A', 'form_ra', 'Mean_Time_To_Restoration', 34, 12),
    ('A', 'form_ra', 'Other_Defect_Total', 24, 13),
    ('A', 'form_ra', 'Presented_Product_Count', 6, 14),
    ('A', 'form_ra', 'Suspension_Tracker', 10, 15),
    ('A', 'form_ra', 'Target_Reliability_Metrics', 12, 16),
    ('A', 'form_ra', 'Track_Defects', 5, 17),
    ('A', 'form_ra', 'track_Factory_Defects', 161, 18),
    ('A', 'form_ra', 'track_Usage_Defects', 162, 19),
    ('A', 'form_ra', 'Unknown_Defects_Total', 23, 20),
    ('A', 'form_ra', 'Usage_Defects_Total', 22, 21),
    ('A', 'form_ra', 'Usage_PKI_Defect_Total', 21, 22),
    ('A', 'form_ra', 'Warranty_Product', 2, 23),
    ('A', 'form_oz', 'Cost_Calculator', 13, 24),
    ('A', 'form_oz', 'Post_Sale_Repair_Costs', 7, 25),
    ('A', 'form_rcp', 'Contracts_Realize', 10, 26),
    ('A', 'form_rcp', 'Cost_Product', 2, 27),
    ('A', 'form_rcp', 'Fake_Product_Incidents_Counter', 131, 28),
    ('A', 'form_rcp', 'One_Time_Restored_Count', 8, 29),
    ('A', 'form_rcp', 'Product_Defect_Fatality_Monitor', 1, 30),
    ('A', 'form_rcp', 'Products_Requiring_Restoration', 7, 31),
    ('B', 'form_ra', 'Claims_count', 13, 1),
    ('B', 'form_ra', 'Cost_Product', 3, 2),
    ('B', 'form_ra', 'Incoming_SON_Tracker', 25, 3),
    ('B', 'form_ra', 'Suspension_Tracker', 10, 4),
    ('B', 'form_ra', 'track_Usage_Defects', 162, 5),
    ('B', 'form_ra', 'track_Factory_Defects', 161, 6),
    ('B', 'form_ra', 'Track_Defects', 0, 7),
    ('B', 'form_ra', 'Post_Sale_Repair_Costs', 4, 8),
    ('B', 'form_ra', 'Accepted_Claims', 14, 9),
    ('B', 'form_ra', 'Construction_Defects_Total', 18, 10),
    ('B', 'form_ra', 'Factory_Defects_Total', 19, 11),
    ('B', 'form_ra', 'Usage_Defects_Total', 22, 12),
    ('B', 'form_ra', 'Factory_PKI_Defect_Total', 20, 13),
    ('B', 'form_ra', 'Usage_PKI_Defect_Total', 21, 14),
    ('B', 'form_ra', 'Unknown_Defects_Total', 23, 15),
    ('B', 'form_ra', 'False_Defects_Total', 341, 16),
    ('B', 'form_ra', 'Other_Defect_Total', 24, 17),
    ('B', 'form_ra', 'Deviation_From_CD_TD_Total', 9, 18),
    ('B', 'form_ra', 'Warranty_Product', 2, 19),
    ('B', 'form_ra', 'Presented_Product_Count', 6, 20),
    ('B', 'form_ra', 'First_Pass_Accepted_Count', 7, 21),
    ('B', 'form_ra', 'Manufactured_Items_Total', 8, 22),
    ('B', 'form_ra', 'Deviation_Approvals_Count', 9, 23),
    ('B', 'form_ra', 'Target_Reliability_Metrics', 12, 24),
    ('B', 'form_ra', 'Achieved_Reliability_Metrics', 11, 25),
    ('B', 'form_ra', 'Mean_Time_To_Restoration', 34, 26),
    ('B', 'form_oz', 'Cost_Calculator', 13, 27),
    ('B', 'form_rcp', 'Product_Defect_Fatality_Monitor', 1, 28),
    ('B', 'form_rcp', 'Contract_Quality_Failure_Tracker', 9, 29),
    ('B', 'form_rcp', 'Fake_Product_Incidents_Counter', 131, 30),
    ('B', 'form_rcp', 'Products_Requiring_Restoration', 8, 31),
    ('B', 'form_rcp', 'One_Time_Restored_Count', 9, 32),
    ('B', 'form_rcp', 'Contracts_Realize', 10, 33)
),

-- Raw registry lines split into fields; the list is null for a wrongly quoted line.
delivery_text AS (
    SELECT line_no, file_name,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           regexp_replace(line_text, '\r$', '') AS text
    FROM registry_lines
),
delivery_lines AS (
    SELECT line_no, file_name, is_header, text,
           CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (
        SELECT *, CASE WHEN is_header THEN regexp_replace(text, '^\x{FEFF}', '') ELSE text END AS body
        FROM delivery_text
    )
),

-- Every text that is read as a number somewhere, with both of its readings.
readings AS (
    SELECT text,
           trimmed = '' AS blank,
           CASE WHEN regexp_full_match(trimmed, '[+-]?[0-9]+') THEN TRY_CAST(trimmed AS BIGINT) END
               AS number,
           CASE WHEN digits = '' THEN 0 ELSE TRY_CAST(digits AS BIGINT) END AS lenient,
           trimmed
    FROM (
        SELECT text,
               regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed,
               regexp_extract(text, '^[ \t]*([+-]?[0-9]+)', 1) AS digits
        FROM (
            SELECT inn AS text FROM companies
            UNION SELECT inn FROM registry
            UNION SELECT hash FROM registry
            UNION SELECT unnest(fields) FROM delivery_lines
        )
    )
),
company AS (
    SELECT id AS company_id, name, inn AS inn_text, number, lenient, trimmed,
           coalesce(blank, true) AS blank
    FROM companies LEFT JOIN readings ON text = inn
),
loaded_company AS (
    SELECT company_id, name, inn, hash FROM company JOIN company_file ON inn = number
),
entry AS (
    SELECT row_no, hash, parent, inn AS inn_text, i.number AS inn, i.lenient,
           coalesce(i.blank, true) AS blank_inn,
           coalesce(h.blank, true) AS blank_hash,
           CASE WHEN bool_and(h.number IS NOT NULL) OVER () THEN h.number::VARCHAR
                ELSE coalesce(hash, '') END AS report_hash
    FROM registry
    LEFT JOIN readings i ON i.text = inn
    LEFT JOIN readings h ON h.text = hash
),
last_entry AS (
    SELECT *, count(*) OVER (PARTITION BY inn) AS entries
    FROM entry WHERE inn IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY inn)
),
lines_by_name AS (
    SELECT line_no, file_name,
           CASE WHEN hash_at IS NULL OR inn_at IS NULL THEN 'missing_column'
                WHEN len(fields) IS DISTINCT FROM width THEN 'bad_line'
                WHEN blank THEN 'blank_inn'
                WHEN number IS NULL THEN 'bad_inn'
                ELSE 'ok' END AS status,
           CASE WHEN status NOT IN ('missing_column', 'bad_line') THEN fields[hash_at] END AS hash,
           CASE WHEN status = 'ok' THEN number END AS inn
    FROM delivery_lines line
    JOIN (
        SELECT file_name, len(fields) AS width,
               len(fields) + 1 - list_position(list_reverse(fields), 'Ссылка') AS hash_at,
               len(fields) + 1 - list_position(list_reverse(fields), 'ИНН') AS inn_at
        FROM delivery_lines WHERE is_header
    ) USING (file_name)
    LEFT JOIN readings ON readings.text = fields[inn_at]
    WHERE NOT is_header AND line.text <> ''
),

-- The rows of all three forms; a field that a form lacks is null.
form_rows AS NOT MATERIALIZED (
    SELECT *, year(period) AS year,
           CASE WHEN form = 'form_rcp' THEN 'Q4'
                WHEN month(period) IN (3, 6, 9, 12) THEN 'Q' || quarter(period) END AS quarter
    FROM (
        SELECT 'form_ra' AS form, *, [*COLUMNS('^field')] AS all_values FROM form_ra
        UNION ALL BY NAME
        SELECT 'form_oz' AS form, *, [*COLUMNS('^field')] AS all_values FROM form_oz
        UNION ALL BY NAME
        SELECT 'form_rcp' AS form, *, [*COLUMNS('^field')] AS all_values FROM form_rcp
    )
),
field_entries AS NOT MATERIALIZED (
    SELECT form, company_id, period, submitted_at, year, quarter, heading[6:]::INT AS field, amount
    FROM (SELECT *, coalesce(field162, 0)::DECIMAL(20, 2) + coalesce(field161, 0) AS field0 FROM form_rows)
    UNPIVOT INCLUDE NULLS (amount FOR heading IN (COLUMNS('^field')))
),
metric_entries AS NOT MATERIALIZED (
    SELECT * FROM field_entries JOIN metric_fields USING (form, field)
),
facts AS NOT MATERIALIZED (
    SELECT catalog, form, metric, company_id, year, quarter, filed AS period, sum(amount) AS value,
           list_position(['form_ra', 'form_oz', 'form_rcp'], form) AS form_rank
    FROM (
        SELECT *, CASE WHEN form = 'form_rcp' THEN make_date(year, 1, 1) ELSE period END AS filed
        FROM metric_entries WHERE company_id IN (SELECT id FROM companies)
    )
    GROUP BY catalog, form, metric, company_id, year, quarter, filed
),
quarter_totals AS (
    SELECT company_id, form, metric, year, quarter, 4 * year + quarter[2]::INT - 1 AS time,
           sum(value) AS value
    FROM facts WHERE catalog = 'A' AND year IS NOT NULL AND quarter IS NOT NULL
    GROUP BY ALL
),
year_totals AS (
    SELECT company_id, metric, year, sum(value) AS value FROM quarter_totals GROUP BY ALL
),

-- The runs of the filled reports: catalog, bounds on the period, and first and last quarter shown.
runs(run, catalog, first_day, end_day, first_time, last_time) AS (VALUES
    ('dense export', 'A', DATE '2019-03-01', DATE '2025-12-01', 4 * 2019, 4 * 2025 + 3),
    ('dense report', 'A', DATE '2024-03-01', DATE '2024-06-01', 4 * 2024, 4 * 2024 + 1),
    ('keyed export', 'B', DATE '-infinity', DATE 'infinity', 4 * 2022, 4 * 2025 + 3),
    ('keyed report', 'B', DATE '2024-03-01', DATE 'infinity', 4 * 2024, 4 * 2025 + 3)
),
run_cells AS (
    SELECT run, time // 4 AS year, 'Q' || (time % 4 + 1) AS quarter, metric
    FROM (SELECT run, catalog, unnest(generate_series(first_time, last_time)) AS time FROM runs)
    JOIN metric_fields USING (catalog)
),
run_facts AS NOT MATERIALIZED (
    SELECT run, company_id, name, number AS inn, metric, year, quarter, sum(amount) AS value,
           list_position(['form_ra', 'form_oz', 'form_rcp'], form) AS form_rank,
           CASE WHEN form <> 'form_rcp' THEN period END AS filed
    FROM metric_entries JOIN runs USING (catalog) JOIN company USING (company_id)
    WHERE period >= first_day AND period < end_day
    GROUP BY ALL
),
dense_cells AS NOT MATERIALIZED (
    SELECT m.run, m.hash, m.name, m.inn, c.year, c.quarter, c.metric, f.value
    FROM (SELECT DISTINCT run, report_hash AS hash, name, inn FROM run_facts JOIN entry USING (inn)) m
    JOIN run_cells c ON c.run = m.run
    LEFT JOIN run_facts f
        ON f.run = m.run AND f.name IS NOT DISTINCT FROM m.name AND f.inn = m.inn
       AND f.year = c.year AND f.quarter = c.quarter AND f.metric = c.metric
),
keyed_facts AS NOT MATERIALIZED (
    SELECT * FROM run_facts WHERE name IS NOT NULL AND quarter IS NOT NULL
),
keyed_cells AS NOT MATERIALIZED (
    SELECT run, hash, name, inn, year, quarter, metric, value
    FROM (
        SELECT run, report_hash AS hash, name, inn FROM keyed_facts JOIN last_entry USING (inn)
        QUALIFY row_number() OVER (PARTITION BY run, report_hash ORDER BY form_rank, company_id) = 1
    )
    JOIN run_cells USING (run)
    LEFT JOIN (
        SELECT run, inn, year, quarter, metric, value FROM keyed_facts
        QUALIFY row_number() OVER (
            PARTITION BY run, inn, year, quarter, metric
            ORDER BY form_rank DESC, company_id DESC, filed DESC) = 1
    ) USING (run, inn, year, quarter, metric)
),

-- The sparse report on the loaded registry table, and on the current registry file.
observed AS NOT MATERIALIZED (
    SELECT company_id, hash, name, inn, year, quarter, metric, value
    FROM facts JOIN company USING (company_id) JOIN company_file ON inn = lenient
    WHERE catalog = 'A'
),
observed_by_file AS NOT MATERIALIZED (
    SELECT company_id, hash, name, inn, year, quarter, metric, value
    FROM facts JOIN company USING (company_id)
    JOIN (
        SELECT inn, hash FROM entry WHERE length(hash) BETWEEN 1 AND 255
        QUALIFY row_no = min(row_no) OVER (PARTITION BY inn)
    ) ON inn = lenient
    WHERE catalog = 'A'
),
quoted_records AS NOT MATERIALIZED (
    SELECT by_file, array_to_string([
        coalesce('"' || replace(regexp_replace(field, '([\\"\n])', '\\\1', 'g'), chr(0), '\0') || '"', '\N')
        FOR field IN [hash, name, inn::VARCHAR, year::VARCHAR, quarter, metric, value::VARCHAR]
    ], ',') AS record
    FROM (SELECT false AS by_file, * FROM observed UNION ALL SELECT true, * FROM observed_by_file)
),

-- The registry's nodes; the parent is null for a root.
nodes AS (
    SELECT hash, CASE WHEN parent IN (SELECT hash FROM entry WHERE NOT blank_hash) THEN parent END AS parent
    FROM entry WHERE NOT blank_hash
    QUALIFY row_no = max(row_no) OVER (PARTITION BY hash)
)
