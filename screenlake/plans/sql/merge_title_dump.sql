WITH changed AS (
    SELECT tconst FROM (FROM typed_title_basics EXCEPT FROM typed_title_basics_next)
), merged AS (
    SELECT *, false AS withdrawn FROM typed_title_basics_next
    UNION ALL
    SELECT *, true FROM typed_title_basics ANTI JOIN typed_title_basics_next USING (tconst)
)
SELECT *, if(tconst IN (FROM changed), 2, 1) AS version FROM merged
