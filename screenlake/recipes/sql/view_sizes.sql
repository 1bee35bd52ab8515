SELECT 'name_basics' AS view_name, count(*) AS row_count FROM name_basics
UNION ALL SELECT 'title_akas', count(*) FROM title_akas
UNION ALL SELECT 'title_basics', count(*) FROM title_basics
UNION ALL SELECT 'title_crew', count(*) FROM title_crew
UNION ALL SELECT 'title_episode', count(*) FROM title_episode
UNION ALL SELECT 'title_principals', count(*) FROM title_principals
UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
