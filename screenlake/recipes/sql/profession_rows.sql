SELECT nconst, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS profession
FROM (SELECT nconst, string_split(primaryProfession, ',') AS pieces FROM typed_name_basics)
