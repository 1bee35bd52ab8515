WITH chosen AS (
    SELECT titleId AS tconst, title,
           CASE WHEN region = 'UA' AND language = 'uk' THEN 1 WHEN region = 'UA' THEN 2 ELSE 3 END
               AS tier
    FROM typed_title_akas
    WHERE title IS NOT NULL AND (region = 'UA' OR language = 'uk')
    QUALIFY row_number() OVER (PARTITION BY titleId ORDER BY tier, ordering NULLS LAST, title) = 1
)
SELECT tconst, coalesce(title, primaryTitle) AS display_title,
       coalesce(['region_and_language', 'region', 'language'][tier], 'primary') AS source
FROM typed_title_basics LEFT JOIN chosen USING (tconst)
