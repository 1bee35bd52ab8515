SELECT titleId, title, region, attributes FROM typed_title_akas
