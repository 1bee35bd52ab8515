WITH offers AS (
    SELECT titleId AS tconst, list_sort(list_distinct(list(region))) AS codes
    FROM typed_title_akas GROUP BY titleId
), entries AS (
    SELECT tconst, try_cast(regexp_extract(ordering, '^ *[+-]?[0-9]+ *$') AS INT) AS place, nconst,
           nullif(nullif(category, ''), '\N') AS kind
    FROM (SELECT DISTINCT * FROM title_principals)
), teams AS (
    SELECT tconst,
           list({'ordering': place, 'nconst': nconst, 'category': kind, 'primaryName': primaryName}
                ORDER BY place NULLS LAST, nconst, kind NULLS LAST) AS team
    FROM entries LEFT JOIN typed_name_basics USING (nconst)
    GROUP BY tconst
), parents AS (
    SELECT episode.tconst, series.primaryTitle AS series_title
    FROM typed_title_episode AS episode
    JOIN typed_title_basics AS series ON series.tconst = episode.parentTconst
)
SELECT tconst, primaryTitle, startYear, averageRating, series_title,
       coalesce(codes, []) AS regions, coalesce(team, []) AS credits
FROM typed_title_basics
LEFT JOIN typed_title_ratings USING (tconst)
LEFT JOIN parents USING (tconst)
LEFT JOIN offers USING (tconst)
LEFT JOIN teams USING (tconst)
