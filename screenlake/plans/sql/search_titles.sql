WITH names(tconst, name) AS (
    SELECT tconst, primaryTitle FROM typed_title_basics
    UNION ALL
    SELECT titleId, title FROM typed_title_akas
), entries AS (
    SELECT DISTINCT tconst, replace(lower(run), 'ς', 'σ') AS word
    FROM names, unnest(regexp_extract_all(name, '[\p{L}\p{M}\p{Nd}]+')) AS piece(run)
), asked AS (
    SELECT DISTINCT searchId, replace(lower(run), 'ς', 'σ') AS word
    FROM typed_title_searches,
         unnest(regexp_extract_all(searchText, '[\p{L}\p{M}\p{Nd}]+')) AS piece(run)
), found AS (
    SELECT searchId, tconst
    FROM (SELECT *, count(*) OVER (PARTITION BY searchId) AS wanted FROM asked)
    JOIN entries USING (word)
    GROUP BY searchId, tconst, wanted
    HAVING count(*) = wanted
)
SELECT searchId,
       (row_number() OVER (each_search ORDER BY numVotes DESC NULLS LAST, tconst))::INT AS row_num,
       tconst, primaryTitle, numVotes, count(*) OVER each_search AS matches
FROM found JOIN typed_title_basics USING (tconst) LEFT JOIN typed_title_ratings USING (tconst)
WINDOW each_search AS (PARTITION BY searchId)
QUALIFY row_num <= 10
