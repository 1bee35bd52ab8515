WITH lists AS (
    SELECT tconst, string_split(genres, ',') AS pieces FROM typed_title_basics
), entries AS (
    SELECT tconst, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS genre
    FROM lists
)
SELECT * FROM entries WHERE genre <> '\N'
