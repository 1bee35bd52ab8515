WITH entries AS (
    SELECT DISTINCT tconst, genre
    FROM typed_title_basics, unnest(string_split(genres, ',')) AS piece(genre)
    WHERE genre NOT IN ('', '\N')
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM entries
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles,
       count(*) * (SELECT count(DISTINCT tconst) FROM entries) / (a.size * b.size) AS lift
FROM sized AS a JOIN sized AS b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
