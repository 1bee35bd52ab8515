SELECT titleId, title, region FROM typed_title_akas WHERE region IS NOT NULL
