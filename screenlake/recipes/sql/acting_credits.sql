SELECT tconst, nconst, category FROM typed_title_principals WHERE category IN ('actor', 'actress')
