SELECT tconst,
       first(tconst) OVER (alike ORDER BY numVotes DESC NULLS LAST, tconst) AS kept_tconst,
       count(*) OVER alike AS group_size
FROM typed_title_basics LEFT JOIN typed_title_ratings USING (tconst)
WHERE titleType <> 'tvEpisode' AND startYear IS NOT NULL AND primaryTitle IS NOT NULL
WINDOW alike AS (PARTITION BY titleType, startYear, lower(trim(primaryTitle, ' ')))
QUALIFY group_size > 1
