WITH offers AS (
    SELECT titleId AS tconst, region, count(*) AS names,
           count(*) OVER (PARTITION BY titleId) AS regions
    FROM typed_title_akas WHERE region IS NOT NULL GROUP BY titleId, region
)
SELECT region, sum(names)::BIGINT AS aliases, count(*) AS titles,
       count(*) / (SELECT count(*) FROM typed_title_basics) AS coverage,
       count(*) FILTER (isAdult = 1) AS adult_titles,
       count(*) FILTER (regions = 1) AS exclusive_titles,
       avg(averageRating) AS mean_rating
FROM offers JOIN typed_title_basics USING (tconst) LEFT JOIN typed_title_ratings USING (tconst)
GROUP BY region
