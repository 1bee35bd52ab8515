SELECT titleType, tconst, averageRating, row_number() OVER best_first AS row_num
FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
WINDOW best_first AS (PARTITION BY titleType ORDER BY averageRating DESC NULLS LAST, tconst)
