SELECT primaryName, category, primaryTitle
FROM typed_title_principals
JOIN typed_title_basics USING (tconst)
JOIN typed_name_basics USING (nconst)
