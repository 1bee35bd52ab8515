WITH RECURSIVE parts AS (
    SELECT tconst, nconst FROM typed_title_principals WHERE category IN ('actor', 'actress')
), edges AS MATERIALIZED (
    SELECT DISTINCT a.nconst, b.nconst AS other
    FROM parts AS a JOIN parts AS b ON a.tconst = b.tconst AND a.nconst <> b.nconst
), removed(nconst) USING KEY (nconst) AS (
    SELECT nconst FROM edges GROUP BY nconst HAVING count(*) < 10
    UNION ALL
    SELECT edges.nconst
    FROM edges LEFT JOIN recurring.removed AS gone ON gone.nconst = edges.other
    WHERE edges.nconst NOT IN (FROM recurring.removed) AND EXISTS (FROM removed)
    GROUP BY edges.nconst
    HAVING count(*) - count(gone.nconst) < 10
)
SELECT nconst, count(*) AS co_stars, count(*) FILTER (other NOT IN (FROM removed)) AS core_co_stars
FROM edges
WHERE nconst NOT IN (FROM removed)
GROUP BY nconst
