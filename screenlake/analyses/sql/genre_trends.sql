WITH entries AS (
    SELECT DISTINCT tconst, floor(startYear / 10)::BIGINT * 10 AS decade, genre
    FROM typed_title_basics, unnest(string_split(genres, ',')) AS piece(genre)
    WHERE startYear IS NOT NULL AND genre NOT IN ('', '\N')
), decades AS (
    SELECT decade, count(DISTINCT tconst) AS size FROM entries GROUP BY decade
), voted AS (
    SELECT * FROM typed_title_ratings WHERE averageRating IS NOT NULL AND numVotes > 0
)
SELECT decade, genre, count(*) AS titles, count(*) / size AS share,
       sum(averageRating * numVotes) / sum(numVotes) AS weighted_rating
FROM entries JOIN decades USING (decade) LEFT JOIN voted USING (tconst)
GROUP BY decade, genre, size
