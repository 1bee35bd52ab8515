SELECT floor(runtimeMinutes / 30)::BIGINT * 30 AS from_minutes, count(*) AS titles
FROM typed_title_basics
GROUP BY from_minutes
