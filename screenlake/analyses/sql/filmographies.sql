SELECT nconst, tconst, startYear,
       row_number() OVER in_time AS position,
       startYear::BIGINT - lag(startYear) OVER in_time AS years_since_previous,
       max(averageRating) OVER in_time AS best_rating_so_far
FROM (SELECT DISTINCT nconst, tconst FROM typed_title_principals)
JOIN typed_title_basics USING (tconst)
LEFT JOIN typed_title_ratings USING (tconst)
WHERE startYear IS NOT NULL
WINDOW in_time AS (PARTITION BY nconst ORDER BY startYear, tconst)
