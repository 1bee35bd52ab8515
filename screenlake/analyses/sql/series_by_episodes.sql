SELECT series.primaryTitle, count(*) AS episodes
FROM typed_title_episode AS episode
JOIN typed_title_basics AS series ON series.tconst = episode.parentTconst
GROUP BY series.primaryTitle
ORDER BY episodes DESC, series.primaryTitle NULLS LAST
LIMIT 50
