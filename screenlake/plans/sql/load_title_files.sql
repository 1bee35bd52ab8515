WITH lines AS (
    SELECT *, first(line) OVER (PARTITION BY fileName ORDER BY lineId) AS header
    FROM title_lines WHERE regexp_matches(line, '[^ \t]')
), records AS (
    SELECT fileName,
           [string_split(line, chr(9))[list_position(string_split(header, chr(9)), name)]
            FOR name IN ['tconst', 'titleType', 'primaryTitle', 'originalTitle', 'isAdult',
                         'startYear', 'endYear', 'runtimeMinutes', 'genres', 'remark']] AS fields
    FROM lines
    WHERE line <> header AND list_contains(string_split(header, chr(9)), 'tconst')
), parsed AS (
    SELECT fileName,
           [nullif(nullif(field, ''), '\N') FOR field IN fields] AS texts,
           [try_cast(regexp_extract(field, '^ *[+-]?[0-9]+ *$') AS INT) FOR field IN fields]
               AS numbers
    FROM records
)
SELECT fileName, texts[1] AS tconst, texts[2] AS titleType, texts[3] AS primaryTitle,
       texts[4] AS originalTitle, numbers[5] AS isAdult, numbers[6] AS startYear,
       numbers[7] AS endYear, numbers[8] AS runtimeMinutes, texts[9] AS genres, texts[10] AS remark
FROM parsed
