WITH names(tconst, name) AS (
    SELECT tconst, primaryTitle FROM typed_title_basics
    UNION ALL
    SELECT titleId, title FROM typed_title_akas
), entries AS (
    SELECT DISTINCT tconst, replace(lower(run), 'ς', 'σ') AS word
    FROM names, unnest(regexp_extract_all(name, '[\p{L}\p{M}\p{Nd}]+')) AS piece(run)
)
SELECT word, count(*) AS titles,
       list(tconst ORDER BY numVotes DESC NULLS LAST, tconst)[:5] AS top_titles
FROM entries JOIN typed_title_basics USING (tconst) LEFT JOIN typed_title_ratings USING (tconst)
GROUP BY word
