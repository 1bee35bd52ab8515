SELECT tconst, startYear, first_year || ' - ' || (first_year + 9) AS decade
FROM (SELECT *, floor(startYear / 10)::BIGINT * 10 AS first_year FROM typed_title_basics)
