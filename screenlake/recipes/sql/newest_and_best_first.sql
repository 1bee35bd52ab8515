SELECT tconst, startYear, averageRating
FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
ORDER BY startYear DESC NULLS LAST, averageRating DESC NULLS LAST, tconst
