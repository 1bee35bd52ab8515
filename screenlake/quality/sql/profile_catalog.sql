WITH cells AS (
    SELECT 'name_basics' AS table_name, *
    FROM name_basics UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_akas', *
    FROM title_akas UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_basics', *
    FROM title_basics UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_crew', *
    FROM title_crew UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_episode', *
    FROM title_episode UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_principals', *
    FROM title_principals UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_ratings', *
    FROM title_ratings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), headings AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('name_basics', 'title_akas', 'title_basics', 'title_crew',
                         'title_episode', 'title_principals', 'title_ratings')
), classified AS (
    SELECT table_name, column_name, cells.table_name AS counted,
           nullif(nullif(cell, ''), '\N') AS known,
           CASE WHEN column_name = 'averageRating' THEN 'double'
                WHEN column_name IN ('isAdult', 'startYear', 'endYear', 'runtimeMinutes',
                                     'birthYear', 'deathYear', 'ordering', 'isOriginalTitle',
                                     'seasonNumber', 'episodeNumber', 'numVotes') THEN 'int'
                ELSE 'string' END AS data_type,
           CASE WHEN data_type = 'int' AND regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                    THEN try_cast(cell AS INT)
                WHEN data_type = 'double' AND regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                    THEN try_cast(cell AS DOUBLE) END AS number
    FROM headings LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, data_type, count(counted) AS row_count,
       count(counted) - count(known) AS missing_count,
       if(data_type = 'string', 0, count(known) - count(number)) AS malformed_count,
       if(data_type = 'string', count(DISTINCT known), count(DISTINCT number)) AS distinct_count
FROM classified
GROUP BY table_name, column_name, data_type
