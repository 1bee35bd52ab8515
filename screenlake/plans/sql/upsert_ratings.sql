WITH latest AS (
    SELECT tconst, averageRating, numVotes, make_timestamp(epoch_us(observedAt)) AS observedAt
    FROM typed_rating_updates AS reading
    WHERE reading.observedAt IS NOT NULL AND averageRating BETWEEN 1 AND 10
    WINDOW last_first AS (PARTITION BY tconst ORDER BY reading.observedAt DESC, updateId DESC)
    QUALIFY row_number() OVER last_first = 1
)
SELECT * FROM latest
UNION ALL
SELECT *, NULL FROM typed_title_ratings ANTI JOIN latest USING (tconst)
