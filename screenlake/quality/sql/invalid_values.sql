WITH checked(table_name, row_key, cell) AS (
    SELECT 'title_basics', tconst, unnest([
        ('isAdult', raw.isAdult, typed.isAdult IS NULL, typed.isAdult NOT IN (0, 1)),
        ('startYear', raw.startYear, typed.startYear IS NULL, false),
        ('endYear', raw.endYear, typed.endYear IS NULL, typed.endYear < typed.startYear),
        ('runtimeMinutes', raw.runtimeMinutes, typed.runtimeMinutes IS NULL,
         typed.runtimeMinutes < 1)])
    FROM title_basics AS raw JOIN typed_title_basics AS typed USING (tconst)
    UNION ALL
    SELECT 'name_basics', nconst, unnest([
        ('birthYear', raw.birthYear, typed.birthYear IS NULL, false),
        ('deathYear', raw.deathYear, typed.deathYear IS NULL, typed.deathYear < typed.birthYear)])
    FROM name_basics AS raw JOIN typed_name_basics AS typed USING (nconst)
    UNION ALL
    SELECT 'title_ratings', tconst, unnest([
        ('averageRating', raw.averageRating, typed.averageRating IS NULL,
         typed.averageRating NOT BETWEEN 1 AND 10),
        ('numVotes', raw.numVotes, typed.numVotes IS NULL, typed.numVotes < 0)])
    FROM title_ratings AS raw JOIN typed_title_ratings AS typed USING (tconst)
), cells(table_name, row_key, column_name, raw_value, is_unreadable, is_impossible) AS (
    SELECT table_name, row_key, cell[1], cell[2], cell[3], cell[4] FROM checked
)
SELECT table_name, row_key, column_name, raw_value,
       CASE WHEN is_unreadable THEN 'malformed'
            WHEN column_name IN ('endYear', 'deathYear') THEN 'before_start'
            ELSE 'out_of_range' END AS problem
FROM cells
WHERE raw_value NOT IN ('', '\N') AND (is_unreadable OR is_impossible)
