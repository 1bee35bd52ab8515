WITH parts AS (
    SELECT tconst, nconst, count(*) OVER (PARTITION BY nconst) AS size
    FROM typed_title_principals
    WHERE category IN ('actor', 'actress')
    GROUP BY tconst, nconst
)
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS shared_titles,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM parts AS a JOIN parts AS b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst, a.size, b.size
HAVING count(*) >= 2
