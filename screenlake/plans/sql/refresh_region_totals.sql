WITH releases AS (
    SELECT region,
           titleId IN (SELECT tconst FROM typed_title_basics WHERE isAdult = 1) AS was_adult,
           titleId IN (SELECT tconst FROM typed_title_basics_next WHERE isAdult = 1) AS is_adult
    FROM typed_title_akas WHERE region IS NOT NULL
)
SELECT region, count(*) FILTER (was_adult) AS old_total,
       count(*) FILTER (NOT was_adult) AS gained,
       count(*) FILTER (NOT is_adult) AS lost,
       count(*) FILTER (is_adult) AS new_total
FROM releases
WHERE was_adult OR is_adult
GROUP BY region
