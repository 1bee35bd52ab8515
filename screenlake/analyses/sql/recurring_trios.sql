WITH teams AS (
    SELECT DISTINCT tconst, nconst
    FROM typed_title_principals JOIN typed_title_basics USING (tconst)
    WHERE titleType = 'movie'
)
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, c.nconst AS nconst_c, count(*) AS movies
FROM teams AS a
JOIN teams AS b ON b.tconst = a.tconst AND a.nconst < b.nconst
JOIN teams AS c ON c.tconst = a.tconst AND b.nconst < c.nconst
GROUP BY ALL
HAVING count(*) >= 3
