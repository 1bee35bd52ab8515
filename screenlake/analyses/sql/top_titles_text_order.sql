WITH rated AS (
    SELECT tconst,
           nullif(raw.primaryTitle, '') AS primaryTitle,
           nullif(raw.genres, '') AS genres,
           nullif(averageRating, '') AS averageRating,
           floor(typed.startYear / 10)::BIGINT * 10 AS first_year
    FROM title_basics AS raw
    JOIN typed_title_basics AS typed USING (tconst)
    JOIN title_ratings USING (tconst)
), entries AS (
    SELECT 'decade' AS chart, first_year || ' - ' || (first_year + 9) AS label, * FROM rated
    UNION ALL
    SELECT 'genre', unnest(string_split(genres, ',')), * FROM rated
)
SELECT chart, label, primaryTitle, averageRating, (row_number() OVER best_first)::INT AS row_num
FROM entries
WHERE label IS DISTINCT FROM '\N'
WINDOW best_first AS (PARTITION BY chart, label ORDER BY averageRating DESC NULLS LAST, tconst)
QUALIFY row_num <= 10
