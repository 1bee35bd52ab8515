SELECT tconst, primaryTitle, endYear::BIGINT - startYear + 1 AS years
FROM typed_title_basics
WHERE endYear::BIGINT - startYear >= 9
