WITH pieces(tconst, nconst, role) AS (
    SELECT tconst, unnest(string_split(directors, ',')), 'director' FROM typed_title_crew
    UNION
    SELECT tconst, unnest(string_split(writers, ',')), 'writer' FROM typed_title_crew
), listed AS (
    SELECT * FROM pieces WHERE nconst NOT IN ('', '\N')
), credited AS (
    SELECT tconst, nconst, category AS role
    FROM typed_title_principals WHERE category IN ('director', 'writer')
)
SELECT *, 'crew' AS found_in FROM (FROM listed EXCEPT FROM credited)
UNION ALL
SELECT *, 'credits' FROM (FROM credited EXCEPT FROM listed)
