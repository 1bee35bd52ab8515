WITH offers AS (
    SELECT region, list(DISTINCT titleId) AS offered
    FROM typed_title_akas WHERE region IS NOT NULL GROUP BY region
), movies AS (
    SELECT * FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
    WHERE titleType = 'movie' AND numVotes IS NOT NULL
)
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY numVotes DESC, tconst))::INT AS row_num,
       tconst, primaryTitle, numVotes
FROM offers JOIN movies ON NOT list_contains(offered, tconst)
QUALIFY row_num <= 10
