WITH described AS (
    SELECT *, floor(startYear / 10)::BIGINT * 10 AS decade, coalesce(isAdult = 1, false) AS adult
    FROM typed_title_basics LEFT JOIN typed_title_ratings USING (tconst)
)
SELECT grouping(titleType, decade, adult)::INT AS rolled_up, titleType, decade, adult,
       count(*) AS titles, count(averageRating) AS rated_titles, avg(averageRating) AS mean_rating,
       coalesce(sum(numVotes), 0)::BIGINT AS votes
FROM described
GROUP BY CUBE (titleType, decade, adult)
HAVING count(*) > 0
