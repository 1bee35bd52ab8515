WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY parentTconst) AS size
    FROM typed_title_episode WHERE parentTconst IS NOT NULL
), parts AS (
    SELECT DISTINCT tconst, nconst
    FROM typed_title_principals WHERE category IN ('actor', 'actress')
)
SELECT parentTconst, nconst, count(*) AS episodes, count(*) / size AS share,
       min(seasonNumber) AS first_season, max(seasonNumber) AS last_season
FROM sized JOIN parts USING (tconst)
GROUP BY parentTconst, nconst, size
HAVING count(*) >= 2 AND 2 * count(*) >= size
