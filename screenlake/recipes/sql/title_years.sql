SELECT tconst, concat_ws(' - ', startYear, endYear) AS years FROM typed_title_basics
