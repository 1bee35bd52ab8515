WITH rated AS (
    SELECT *, floor(startYear / 10)::BIGINT * 10 AS first_year
    FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
)
SELECT first_year || ' - ' || (first_year + 9) AS decade, primaryTitle, averageRating,
       (row_number() OVER best_first)::INT AS row_num
FROM rated
WINDOW best_first AS (PARTITION BY first_year ORDER BY averageRating DESC NULLS LAST, tconst)
QUALIFY row_num <= 10
ORDER BY decade DESC NULLS LAST, row_num
