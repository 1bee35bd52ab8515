SELECT tconst, titleType, primaryTitle FROM typed_title_basics
