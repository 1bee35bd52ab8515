WITH jobs AS (
    SELECT DISTINCT nconst, tconst, category, startYear, averageRating
    FROM typed_title_principals
    JOIN typed_title_basics USING (tconst)
    LEFT JOIN typed_title_ratings USING (tconst)
), careers AS (
    SELECT nconst, count(*) AS works, min(startYear) AS first_year, max(startYear) AS last_year,
           avg(averageRating) AS mean_rating
    FROM (SELECT DISTINCT * EXCLUDE (category) FROM jobs)
    GROUP BY nconst
), trades AS (
    SELECT nconst, category AS main_category
    FROM jobs WHERE category IS NOT NULL
    GROUP BY nconst, category
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, category) = 1
)
SELECT nconst, primaryName, coalesce(works, 0) AS titles, first_year, last_year, mean_rating,
       main_category
FROM typed_name_basics LEFT JOIN careers USING (nconst) LEFT JOIN trades USING (nconst)
