WITH masked AS (
    SELECT number, digit_position,
           left(digits, digit_position - 1) || '?' || right(digits, 12 - digit_position) AS mask
    FROM (
        SELECT number, lpad(number::VARCHAR, 12, '0') AS digits, unnest(range(1, 13)) AS digit_position
        FROM (SELECT number FROM company UNION SELECT inn FROM entry)
        WHERE number BETWEEN 0 AND 999999999999
    )
)
SELECT company_id, other.number AS candidate_inn, own.number AS inn, own.digit_position, hash,
       other.number IN (SELECT number FROM company WHERE number IS NOT NULL) AS taken
FROM company JOIN masked own USING (number) JOIN masked other USING (mask)
JOIN last_entry ON last_entry.inn = other.number
WHERE own.number NOT IN (SELECT inn FROM last_entry)
