SELECT * FROM typed_title_basics ORDER BY tconst LIMIT 10
