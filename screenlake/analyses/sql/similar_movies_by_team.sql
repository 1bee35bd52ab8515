WITH teams AS (
    SELECT tconst, nconst, count(*) OVER (PARTITION BY tconst) AS size
    FROM typed_title_principals JOIN typed_title_basics USING (tconst)
    WHERE titleType = 'movie'
    GROUP BY tconst, nconst
)
SELECT a.tconst AS tconst_a, b.tconst AS tconst_b, count(*)::INT AS shared_people,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM teams AS a JOIN teams AS b ON a.nconst = b.nconst AND a.tconst < b.tconst
GROUP BY a.tconst, b.tconst, a.size, b.size
HAVING shared_people >= 3 AND similarity >= 0.6
