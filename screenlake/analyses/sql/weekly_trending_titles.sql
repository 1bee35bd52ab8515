WITH closing AS (
    SELECT tconst, date_trunc('week', make_timestamp(epoch_us(observedAt)))::DATE AS week_start,
           last(numVotes ORDER BY observedAt, updateId)::BIGINT AS votes
    FROM typed_rating_updates
    WHERE observedAt IS NOT NULL AND numVotes >= 0
    GROUP BY ALL
), gains AS (
    SELECT week_start, tconst, votes - coalesce(lag(votes) OVER weekly, numVotes, 0) AS gain
    FROM closing LEFT JOIN typed_title_ratings USING (tconst)
    WINDOW weekly AS (PARTITION BY tconst ORDER BY week_start)
), chart AS (
    SELECT *, (row_number() OVER most_first)::INT AS row_num
    FROM gains
    WINDOW most_first AS (PARTITION BY week_start ORDER BY gain DESC, tconst)
    QUALIFY row_num <= 20
)
SELECT chart.week_start, chart.row_num, chart.tconst, chart.gain,
       earlier.row_num AS previous_row_num
FROM chart
LEFT JOIN chart AS earlier
    ON earlier.tconst = chart.tconst AND earlier.week_start = chart.week_start - 7
