SELECT tconst, first_year || ' - ' || (first_year + 9) AS decade
FROM (SELECT tconst, floor(startYear / 10)::BIGINT * 10 AS first_year FROM typed_title_basics)
WHERE first_year IS NOT NULL
