SELECT tconst, primaryTitle, startYear FROM typed_title_basics WHERE startYear BETWEEN 1990 AND 1999
