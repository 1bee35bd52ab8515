SELECT nconst, string_split(primaryProfession, ',') AS professions FROM typed_name_basics
