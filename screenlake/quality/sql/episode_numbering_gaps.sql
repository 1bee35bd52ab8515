SELECT parentTconst, seasonNumber,
       lag(episodeNumber, 1, 0) OVER in_order + 1 AS first_missing,
       episodeNumber - 1 AS last_missing
FROM (SELECT DISTINCT parentTconst, seasonNumber, episodeNumber FROM typed_title_episode)
WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber >= 1
WINDOW in_order AS (PARTITION BY parentTconst, seasonNumber ORDER BY episodeNumber)
QUALIFY first_missing <= last_missing
