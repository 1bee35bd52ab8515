WITH rated AS (
    SELECT *, floor(startYear / 10)::BIGINT * 10 AS first_year
    FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
    WHERE averageRating IS NOT NULL
)
SELECT tconst, first_year || ' - ' || (first_year + 9) AS period, averageRating,
       row_number() OVER (PARTITION BY first_year ORDER BY averageRating DESC, tconst) AS row_num,
       rank() OVER (PARTITION BY first_year ORDER BY averageRating DESC) AS shared_rank,
       cume_dist() OVER (PARTITION BY first_year ORDER BY averageRating) AS percentile
FROM rated
