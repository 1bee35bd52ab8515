WITH directed AS (
    SELECT DISTINCT tconst, director
    FROM typed_title_crew, unnest(string_split(directors, ',')) AS piece(director)
    WHERE director NOT IN ('', '\N')
), parts AS (
    SELECT DISTINCT tconst, nconst AS performer
    FROM typed_title_principals WHERE category IN ('actor', 'actress')
)
SELECT director,
       (row_number() OVER most_first)::INT AS row_num,
       performer, count(*) AS shared_titles, avg(averageRating) AS mean_rating
FROM directed JOIN parts USING (tconst) LEFT JOIN typed_title_ratings USING (tconst)
WHERE director <> performer
GROUP BY director, performer
WINDOW most_first AS (PARTITION BY director ORDER BY count(*) DESC, performer)
QUALIFY row_num <= 3
