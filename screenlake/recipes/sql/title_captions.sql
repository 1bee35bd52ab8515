SELECT tconst, primaryTitle || ' (' || startYear || ')' AS caption FROM typed_title_basics
