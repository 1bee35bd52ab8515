SELECT primaryName, primaryTitle, characters
FROM typed_title_principals
JOIN typed_title_basics USING (tconst)
JOIN typed_name_basics USING (nconst)
WHERE category IN ('actor', 'actress') AND characters IS NOT NULL
