WITH cells(column_name, cell, parsed, counted) AS (
    SELECT unnest(['tconst', 'averageRating', 'numVotes']),
           unnest([tconst, raw.averageRating, raw.numVotes]),
           unnest([tconst, (typed.averageRating + 0)::TEXT, typed.numVotes::TEXT]),
           true
    FROM title_ratings AS raw JOIN typed_title_ratings AS typed USING (tconst)
), headings(column_name, data_type) AS (
    VALUES ('tconst', 'string'), ('averageRating', 'double'), ('numVotes', 'int')
)
SELECT column_name, data_type, count(counted) AS row_count,
       count(counted) FILTER (cell IS NULL OR cell IN ('', '\N')) AS missing_count,
       count(counted) FILTER (cell NOT IN ('', '\N') AND parsed IS NULL) AS malformed_count,
       count(DISTINCT parsed) AS distinct_count
FROM headings LEFT JOIN cells USING (column_name)
GROUP BY column_name, data_type
