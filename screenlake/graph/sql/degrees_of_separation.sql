WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.nconst, b.nconst AS other
    FROM typed_title_principals AS a JOIN typed_title_principals AS b USING (tconst)
), people AS (
    SELECT nconst, count(DISTINCT tconst) AS titles FROM typed_title_principals GROUP BY nconst
), reached(nconst, distance, via_nconst) USING KEY (nconst) AS (
    (SELECT nconst, 0, NULL::TEXT FROM people ORDER BY titles DESC, nconst LIMIT 1)
    UNION ALL
    SELECT other, min(distance) + 1, min(nconst)
    FROM reached JOIN links USING (nconst)
    WHERE other NOT IN (SELECT nconst FROM recurring.reached)
    GROUP BY other
)
SELECT nconst, distance, via_nconst FROM people LEFT JOIN reached USING (nconst)
