SELECT row_number() OVER (
           ORDER BY startYear DESC NULLS LAST, averageRating DESC NULLS LAST, tconst
       ) AS position,
       tconst, primaryTitle, startYear, averageRating
FROM typed_title_basics LEFT JOIN typed_title_ratings USING (tconst)
