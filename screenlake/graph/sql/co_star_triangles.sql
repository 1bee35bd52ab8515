WITH parts AS (
    SELECT DISTINCT tconst, nconst
    FROM typed_title_principals WHERE category IN ('actor', 'actress')
), edges AS (
    SELECT DISTINCT a.nconst AS low, b.nconst AS high
    FROM parts AS a JOIN parts AS b ON a.tconst = b.tconst AND a.nconst < b.nconst
), degrees AS (
    SELECT nconst, count(*) AS co_stars
    FROM (SELECT unnest([low, high]) AS nconst FROM edges) GROUP BY nconst
), corners AS (
    SELECT unnest([a.low, b.low, b.high]) AS nconst, 1 AS corner
    FROM edges AS a
    JOIN edges AS b ON b.low = a.high
    JOIN edges AS c ON c.low = a.low AND c.high = b.high
)
SELECT nconst, co_stars, count(corner) AS triangles,
       if(co_stars = 1, 0, triangles / (co_stars * (co_stars - 1) / 2)) AS clustering
FROM degrees LEFT JOIN corners USING (nconst)
GROUP BY nconst, co_stars
