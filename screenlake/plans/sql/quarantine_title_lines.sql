WITH lines AS (
    SELECT *, string_split(line, chr(9)) AS fields,
           first(fields) OVER (PARTITION BY fileName ORDER BY lineId) AS header
    FROM title_lines WHERE regexp_matches(line, '[^ \t]')
), records AS (
    SELECT *, fields[list_position(header, 'tconst')] AS tconst,
           [fields[list_position(header, name)]
            FOR name IN ['isAdult', 'startYear', 'endYear', 'runtimeMinutes']] AS numbers
    FROM lines WHERE fields <> header
), checked AS (
    SELECT *, CASE
        WHEN NOT list_contains(header, 'tconst') THEN 'no_key_column'
        WHEN len(fields) < len(header) THEN 'too_few_fields'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        WHEN tconst IN ('', '\N') THEN 'missing_key'
        WHEN list_bool_or([
            field NOT IN ('', '\N')
                AND try_cast(regexp_extract(field, '^ *[+-]?[0-9]+ *$') AS INT) IS NULL
            FOR field IN numbers]) THEN 'bad_number' END AS fault
    FROM records
)
SELECT lineId, fileName, coalesce(fault, 'repeated_key') AS reason, line
FROM checked
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY tconst, fault ORDER BY lineId) > 1
