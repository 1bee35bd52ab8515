WITH lists AS (
    SELECT tconst, nconst, if(json_valid(characters), characters, '[]') AS characters
    FROM typed_title_principals
    WHERE category IN ('actor', 'actress')
      AND regexp_full_match(characters, '\s*\[\s*"([^"\\]|\\.)*"(\s*,\s*"([^"\\]|\\.)*")*\s*\]\s*')
)
SELECT character_name, count(DISTINCT nconst) AS performers, count(DISTINCT tconst) AS titles
FROM lists, unnest(json_extract_string(characters, '$[*]')) AS piece(character_name)
WHERE character_name <> ''
GROUP BY character_name
ORDER BY performers DESC, character_name
LIMIT 100
