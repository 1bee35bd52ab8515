WITH instants AS (
    SELECT tconst, observedAt, arg_max(averageRating, updateId) AS rating
    FROM typed_rating_updates
    WHERE observedAt IS NOT NULL AND averageRating BETWEEN 1 AND 10
    GROUP BY tconst, observedAt
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY observedAt)
            - row_number() OVER (PARTITION BY tconst, rating ORDER BY observedAt) AS run
    FROM instants
)
SELECT tconst, make_timestamp(epoch_us(min(observedAt))) AS valid_from,
       lead(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from) AS valid_to,
       rating AS averageRating, count(*) AS readings
FROM runs
GROUP BY tconst, rating, run
