WITH RECURSIVE removed(tconst) AS (
    SELECT tconst FROM typed_title_basics WHERE isAdult = 1
    UNION
    SELECT episode.tconst FROM title_episode AS episode JOIN removed ON parentTconst = removed.tconst
), named(tconst, nconst) AS (
    SELECT tconst, nconst FROM title_principals
    UNION ALL
    SELECT tconst, unnest(string_split(concat_ws(',', directors, writers), ',')) FROM title_crew
), removed_people AS (
    SELECT nconst FROM named EXCEPT SELECT nconst FROM named ANTI JOIN removed USING (tconst)
), lists AS (
    SELECT nconst, string_agg(tconst, ',' ORDER BY place) AS remaining
    FROM (
        SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst,
               generate_subscripts(string_split(knownForTitles, ','), 1) AS place
        FROM name_basics
    ) ANTI JOIN removed USING (tconst)
    GROUP BY nconst
), by_title(table_name, fields) AS (
    SELECT 'title_akas', [*COLUMNS(*)] FROM title_akas
    UNION ALL SELECT 'title_basics', [*COLUMNS(*)] FROM title_basics
    UNION ALL SELECT 'title_crew', [*COLUMNS(*)] FROM title_crew
    UNION ALL SELECT 'title_episode', [*COLUMNS(*)] FROM title_episode
    UNION ALL SELECT 'title_principals', [*COLUMNS(*)] FROM title_principals
    UNION ALL SELECT 'title_ratings', [*COLUMNS(*)] FROM title_ratings
), kept AS (
    SELECT * FROM by_title ANTI JOIN removed ON tconst = fields[1]
    UNION ALL
    SELECT 'name_basics', [nconst, primaryName, birthYear, deathYear, primaryProfession, remaining]
    FROM name_basics LEFT JOIN lists USING (nconst) ANTI JOIN removed_people USING (nconst)
)
SELECT table_name,
       array_to_string([
           coalesce(nullif(regexp_replace(field, '[\t\r\n]', ' ', 'g'), ''), '\N')
           FOR field IN fields
       ], chr(9)) AS line
FROM kept
