WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.nconst, b.nconst AS other
    FROM typed_title_principals AS a JOIN typed_title_principals AS b USING (tconst)
), lowest(nconst, component) USING KEY (nconst) AS (
    SELECT nconst, min(other) FROM links GROUP BY nconst
    UNION ALL
    SELECT links.other, min(changed.component)
    FROM lowest AS changed
    JOIN links ON links.nconst = changed.nconst
    JOIN recurring.lowest AS known ON known.nconst = links.other
    WHERE changed.component < known.component
    GROUP BY links.other
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM lowest
