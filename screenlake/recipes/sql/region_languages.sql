SELECT DISTINCT region, language FROM typed_title_akas
