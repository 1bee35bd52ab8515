WITH scored AS (
    SELECT tconst, primaryTitle, averageRating, numVotes,
           (numVotes * averageRating + 1000 * avg(averageRating) OVER ())
               / (numVotes::DOUBLE + 1000) AS score
    FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
    WHERE titleType = 'movie' AND averageRating IS NOT NULL AND numVotes > 0
)
SELECT (row_number() OVER (ORDER BY score DESC, tconst))::INT AS row_num, *
FROM scored
QUALIFY row_num <= 250
ORDER BY row_num
