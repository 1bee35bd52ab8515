WITH entries AS (
    SELECT tconst, try_cast(regexp_extract(ordering, '^ *[+-]?[0-9]+ *$') AS INT) AS place, nconst,
           nullif(nullif(category, ''), '\N') AS kind
    FROM (SELECT DISTINCT * FROM title_principals)
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY tconst ORDER BY place NULLS LAST, nconst, kind NULLS LAST
    ) AS number
    FROM entries SEMI JOIN typed_title_basics USING (tconst)
)
SELECT tconst, (number + 999) // 1000 AS page,
       list({'ordering': place, 'nconst': nconst, 'category': kind, 'primaryName': primaryName}
            ORDER BY number) AS credits
FROM numbered LEFT JOIN typed_name_basics USING (nconst)
GROUP BY ALL
