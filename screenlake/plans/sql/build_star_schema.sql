WITH title_ids AS (
    SELECT tconst, row_number() OVER (ORDER BY tconst) AS title_id
    FROM (SELECT tconst FROM title_basics UNION SELECT tconst FROM title_principals)
), person_ids AS (
    SELECT nconst, row_number() OVER (ORDER BY nconst) AS person_id
    FROM (SELECT nconst FROM name_basics UNION SELECT nconst FROM title_principals)
)
SELECT tconst, ordering, nconst, title_id, person_id,
       nullif(nullif(category, ''), '\N') AS category, primaryTitle, startYear, averageRating,
       list_sort(list_distinct(
           [genre FOR genre IN string_split(coalesce(genres, ''), ',') IF genre NOT IN ('', '\N')]
       )) AS genres,
       primaryName, title.tconst IS NULL OR person.nconst IS NULL AS placeholder
FROM (SELECT DISTINCT * FROM title_principals)
JOIN title_ids USING (tconst)
JOIN person_ids USING (nconst)
LEFT JOIN typed_title_basics AS title USING (tconst)
LEFT JOIN typed_name_basics AS person USING (nconst)
LEFT JOIN (SELECT tconst AS rated, averageRating FROM typed_title_ratings) ON rated = title.tconst
