SELECT tconst, titleType, primaryTitle, startYear, averageRating, numVotes
FROM typed_title_basics JOIN typed_title_ratings USING (tconst)
