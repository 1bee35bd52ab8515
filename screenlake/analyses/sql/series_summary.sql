SELECT series.tconst, series.primaryTitle, count(*) AS episodes,
       count(DISTINCT seasonNumber) AS seasons,
       min(own.startYear) AS first_year, max(own.startYear) AS last_year,
       (sum(own.runtimeMinutes) FILTER (own.runtimeMinutes > 0))::BIGINT AS total_minutes,
       first(episode.tconst ORDER BY averageRating DESC, episode.tconst)
           FILTER (averageRating IS NOT NULL) AS best_episode
FROM typed_title_episode AS episode
JOIN typed_title_basics AS series ON series.tconst = episode.parentTconst
LEFT JOIN typed_title_basics AS own ON own.tconst = episode.tconst
LEFT JOIN typed_title_ratings AS rating ON rating.tconst = episode.tconst
GROUP BY series.tconst, series.primaryTitle
