SELECT region, count(*) AS total
FROM typed_title_akas
WHERE region IS NOT NULL AND titleId IN (SELECT tconst FROM typed_title_basics WHERE isAdult = 1)
GROUP BY region
ORDER BY total DESC, region
LIMIT 100
