WITH compared AS (
    SELECT coalesce(a.tconst, b.tconst) AS tconst,
           CASE WHEN a.tconst IS NULL THEN 'added' WHEN b.tconst IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           [if(a.titleType IS DISTINCT FROM b.titleType, 'titleType', NULL),
            if(a.primaryTitle IS DISTINCT FROM b.primaryTitle, 'primaryTitle', NULL),
            if(a.originalTitle IS DISTINCT FROM b.originalTitle, 'originalTitle', NULL),
            if(a.isAdult IS DISTINCT FROM b.isAdult, 'isAdult', NULL),
            if(a.startYear IS DISTINCT FROM b.startYear, 'startYear', NULL),
            if(a.endYear IS DISTINCT FROM b.endYear, 'endYear', NULL),
            if(a.runtimeMinutes IS DISTINCT FROM b.runtimeMinutes, 'runtimeMinutes', NULL),
            if(a.genres IS DISTINCT FROM b.genres, 'genres', NULL)] AS differing
    FROM typed_title_basics AS a FULL JOIN typed_title_basics_next AS b ON a.tconst = b.tconst
)
SELECT tconst, change,
       [name FOR name IN differing IF name IS NOT NULL AND change = 'changed'] AS changed_columns
FROM compared
WHERE change <> 'changed' OR list_count(differing) > 0
