WITH to_titles(link, missing_key) AS (
    SELECT 'title_akas.titleId', titleId FROM title_akas
    UNION ALL SELECT 'title_principals.tconst', tconst FROM title_principals
    UNION ALL SELECT 'title_episode.tconst', tconst FROM title_episode
    UNION ALL SELECT 'title_episode.parentTconst', parentTconst FROM title_episode
    UNION ALL SELECT 'title_ratings.tconst', tconst FROM title_ratings
    UNION ALL SELECT 'title_crew.tconst', tconst FROM title_crew
    UNION ALL SELECT 'name_basics.knownForTitles', unnest(string_split(knownForTitles, ','))
              FROM name_basics
), to_people(link, missing_key) AS (
    SELECT 'title_principals.nconst', nconst FROM title_principals
    UNION ALL SELECT 'title_crew.directors', unnest(string_split(directors, ',')) FROM title_crew
    UNION ALL SELECT 'title_crew.writers', unnest(string_split(writers, ',')) FROM title_crew
), broken AS (
    SELECT * FROM to_titles WHERE missing_key NOT IN (SELECT tconst FROM title_basics)
    UNION ALL
    SELECT * FROM to_people WHERE missing_key NOT IN (SELECT nconst FROM name_basics)
)
SELECT link, missing_key, count(*) AS mentions
FROM broken
WHERE missing_key NOT IN ('', '\N')
GROUP BY link, missing_key
