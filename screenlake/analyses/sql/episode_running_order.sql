SELECT tconst, parentTconst,
       row_number() OVER viewing AS position,
       lead(tconst) OVER viewing AS next_tconst,
       avg(averageRating) OVER (viewing ROWS 4 PRECEDING) AS recent_rating
FROM typed_title_episode LEFT JOIN typed_title_ratings USING (tconst)
WHERE parentTconst IS NOT NULL
WINDOW viewing AS (
    PARTITION BY parentTconst ORDER BY seasonNumber NULLS LAST, episodeNumber NULLS LAST, tconst
)
