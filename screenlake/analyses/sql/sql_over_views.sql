SELECT nconst, primaryName, count(*) AS roles, min(startYear) AS first_year
FROM typed_title_principals
JOIN typed_title_basics USING (tconst)
JOIN typed_name_basics USING (nconst)
WHERE category IN ('actor', 'actress') AND characters IS NOT NULL
  AND birthYear BETWEEN 1801 AND 1900
GROUP BY nconst, primaryName
