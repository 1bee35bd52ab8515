SELECT primaryTitle FROM typed_title_basics WHERE titleType = 'movie' AND runtimeMinutes > 120
