WITH runs AS (
    SELECT startYear, endYear FROM typed_title_basics
    WHERE titleType = 'tvSeries' AND startYear <= coalesce(endYear, startYear)
)
SELECT year::INT AS year,
       count(*) FILTER (startYear = year) AS started,
       count(*) FILTER (endYear = year) AS ended,
       count(startYear) AS on_air
FROM range(1900, 2026) AS calendar(year)
LEFT JOIN runs ON year BETWEEN startYear AND coalesce(endYear, 2025)
GROUP BY year
