SELECT DISTINCT title FROM typed_title_akas WHERE region = 'UA'
