SELECT titleId, title FROM typed_title_akas WHERE isOriginalTitle = 1
