WITH listed AS (
    SELECT DISTINCT nconst, tconst, list_position(string_split(knownForTitles, ','), tconst) AS pos
    FROM typed_name_basics, unnest(string_split(knownForTitles, ',')) AS piece(tconst)
    WHERE tconst NOT IN ('', '\N')
)
SELECT nconst, primaryName,
       coalesce(list(primaryTitle ORDER BY pos) FILTER (primaryTitle IS NOT NULL), []) AS known_for,
       (count(pos) - count(primaryTitle))::INT AS unresolved
FROM typed_name_basics LEFT JOIN listed USING (nconst) LEFT JOIN typed_title_basics USING (tconst)
GROUP BY nconst, primaryName
