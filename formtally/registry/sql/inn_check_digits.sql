WITH written AS (
    SELECT table_name, ref_id, regexp_extract(inn, '[0-9]+') AS text
    FROM (
        SELECT 'companies' AS table_name, id AS ref_id, inn FROM companies
        UNION ALL SELECT 'registry', row_no, inn FROM registry
        UNION ALL SELECT 'inn_entries', entry_id, inn FROM inn_entries
    )
    WHERE TRY_CAST(regexp_extract(
        inn, '^[\t-\r\x{85}\pZ]*([+-]?[0-9]+)[\t-\r\x{85}\pZ]*$', 1
    ) AS BIGINT) IS NOT NULL
),
padded AS (
    SELECT table_name, ref_id,
           CASE WHEN length(text) <= 10 THEN lpad(text, 10, '0')
                WHEN length(text) = 11 THEN '0' || text ELSE text END AS digits,
           string_split(digits, '')::INTEGER[] AS d
    FROM written
),
checked AS (
    SELECT table_name, ref_id, digits,
           list_dot_product(d[1:9], [2, 4, 10, 3, 5, 9, 4, 6, 8])::INTEGER % 11 % 10 AS tenth,
           list_dot_product(d[1:10], [7, 2, 4, 10, 3, 5, 9, 4, 6, 8])::INTEGER % 11 % 10 AS eleventh,
           (list_dot_product(d[1:10], [3, 7, 2, 4, 10, 3, 5, 9, 4, 6])::INTEGER + 8 * eleventh)
               % 11 % 10 AS twelfth,
           CASE length(digits) WHEN 10 THEN tenth::VARCHAR WHEN 12 THEN concat(eleventh, twelfth) END
               AS expected_control,
           coalesce(ends_with(digits, expected_control), false) AS passes
    FROM padded
),
neighbours AS (
    SELECT digits, left(digits, place - 1) || digit || digits[place + 1:] AS neighbour
    FROM (SELECT DISTINCT digits FROM checked WHERE NOT passes), range(1, 13) p(place), range(10) d(digit)
    WHERE place <= length(digits)
),
found AS (
    SELECT digits, count(*) AS candidates, min(neighbour) AS candidate
    FROM neighbours WHERE neighbour IN (SELECT digits FROM checked WHERE passes) GROUP BY digits
)
SELECT table_name, ref_id, digits, expected_control, coalesce(candidates, 0) AS candidates,
       CASE WHEN candidates = 1 THEN candidate END AS suggested_inn
FROM checked LEFT JOIN found USING (digits) WHERE NOT passes
