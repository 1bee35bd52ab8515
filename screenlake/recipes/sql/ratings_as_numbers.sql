SELECT raw.*, typed.averageRating AS rating, typed.numVotes AS votes
FROM title_ratings AS raw JOIN typed_title_ratings AS typed USING (tconst)
