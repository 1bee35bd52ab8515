SELECT titleType, tconst, primaryTitle, numVotes, (row_number() OVER most_first)::INT AS row_num
FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
WINDOW most_first AS (PARTITION BY titleType ORDER BY numVotes DESC NULLS LAST, tconst)
QUALIFY row_num <= 10
