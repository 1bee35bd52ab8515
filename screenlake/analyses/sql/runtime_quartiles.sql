SELECT titleType, floor(startYear / 10)::BIGINT * 10 AS decade, count(*) AS titles,
       quantile_cont(runtimeMinutes, 0.25) AS q1,
       quantile_cont(runtimeMinutes, 0.5) AS median,
       quantile_cont(runtimeMinutes, 0.75) AS q3,
       avg((runtimeMinutes > 120)::INT) AS long_share
FROM typed_title_basics
WHERE runtimeMinutes > 0
GROUP BY ALL
