SELECT tconst, primaryTitle, directors, writers
FROM typed_title_basics JOIN typed_title_crew USING (tconst)
