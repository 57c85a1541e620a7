SELECT year, (CASE WHEN year <= 2021 THEN 1 ELSE 2 END)::BIGINT AS written_by,
       count(*) AS row_count, count(DISTINCT inn) AS inn_count,
       count(*) - count(value) AS null_values, coalesce(sum(value), 0)::DOUBLE AS value_total
FROM observed WHERE year IS NOT NULL
GROUP BY year
