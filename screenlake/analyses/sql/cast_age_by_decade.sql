WITH parts AS (
    SELECT DISTINCT tconst, nconst, category, floor(startYear / 10)::BIGINT * 10 AS decade,
           startYear::BIGINT - birthYear AS age
    FROM typed_title_principals
    JOIN typed_title_basics USING (tconst)
    JOIN typed_name_basics USING (nconst)
    WHERE category IN ('actor', 'actress')
)
SELECT decade, category, count(*) AS appearances, count(DISTINCT nconst) AS people,
       avg(age) AS mean_age, median(age) AS median_age
FROM parts
WHERE age BETWEEN 0 AND 100
GROUP BY decade, category
