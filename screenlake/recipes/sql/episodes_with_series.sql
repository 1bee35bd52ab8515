SELECT episode.tconst, series.primaryTitle AS series_title, seasonNumber, episodeNumber
FROM typed_title_episode AS episode
JOIN typed_title_basics AS series ON series.tconst = episode.parentTconst
