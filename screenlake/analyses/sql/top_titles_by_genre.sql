WITH entries AS (
    SELECT *, unnest(string_split(genres, ',')) AS genre
    FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
)
SELECT genre, primaryTitle, averageRating, (row_number() OVER best_first)::INT AS row_num
FROM entries
WHERE genre <> '\N'
WINDOW best_first AS (PARTITION BY genre ORDER BY averageRating DESC NULLS LAST, tconst)
QUALIFY row_num <= 10
ORDER BY genre DESC, row_num
