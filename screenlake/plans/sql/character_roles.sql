WITH lists AS (
    SELECT tconst, nconst, if(json_valid(characters), characters, '[]') AS characters
    FROM typed_title_principals
    WHERE category IN ('actor', 'actress')
      AND regexp_full_match(characters, '\s*\[\s*"([^"\\]|\\.)*"(\s*,\s*"([^"\\]|\\.)*")*\s*\]\s*')
)
SELECT DISTINCT tconst, nconst, character_name
FROM lists, unnest(json_extract_string(characters, '$[*]')) AS piece(character_name)
WHERE character_name <> ''
