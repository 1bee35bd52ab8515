WITH seasons AS (
    SELECT parentTconst, seasonNumber, count(*) AS rated_episodes,
           avg(averageRating) AS mean_rating, coalesce(sum(numVotes), 0)::BIGINT AS votes
    FROM typed_title_episode JOIN typed_title_ratings USING (tconst)
    WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND averageRating IS NOT NULL
    GROUP BY parentTconst, seasonNumber
)
SELECT *, lag(mean_rating) OVER in_order AS previous_mean,
       lag(votes) OVER in_order AS previous_votes
FROM seasons
WINDOW in_order AS (PARTITION BY parentTconst ORDER BY seasonNumber)
