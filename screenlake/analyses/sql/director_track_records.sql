WITH directed AS (
    SELECT DISTINCT tconst, nconst
    FROM typed_title_crew, unnest(string_split(directors, ',')) AS piece(nconst)
    WHERE nconst NOT IN ('', '\N')
)
SELECT nconst, primaryName, count(*) AS rated_titles, avg(averageRating) AS mean_rating,
       coalesce(sum(numVotes), 0)::BIGINT AS votes,
       first(tconst ORDER BY averageRating DESC, tconst) AS best_tconst
FROM directed JOIN typed_title_ratings USING (tconst) LEFT JOIN typed_name_basics USING (nconst)
WHERE averageRating IS NOT NULL
GROUP BY nconst, primaryName
HAVING count(*) >= 3
