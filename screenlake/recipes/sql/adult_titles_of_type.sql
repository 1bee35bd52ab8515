SELECT tconst, primaryTitle FROM typed_title_basics WHERE titleType = 'movie' AND isAdult = 1
