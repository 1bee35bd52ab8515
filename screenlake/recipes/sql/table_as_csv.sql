SELECT * FROM typed_title_basics
