WITH entry AS (
    SELECT tconst AS old,
           if(titleType <> 'tvEpisode' AND startYear IS NOT NULL AND primaryTitle IS NOT NULL,
              first(tconst) OVER (
                  PARTITION BY titleType, startYear, lower(trim(primaryTitle, ' '))
                  ORDER BY numVotes DESC NULLS LAST, tconst
              ),
              tconst) AS kept,
           averageRating AS rating, numVotes AS votes,
           if(averageRating IS NOT NULL AND numVotes > 0, numVotes, NULL) AS weight
    FROM typed_title_basics LEFT JOIN typed_title_ratings USING (tconst)
), things(old, kind, thing) AS (
    SELECT tconst, 'credit', [nconst, category, job, characters] FROM typed_title_principals
    UNION ALL
    SELECT titleId, 'alias', [title, region, language] FROM typed_title_akas
    UNION ALL
    SELECT tconst, 'crew', [person]
    FROM typed_title_crew, unnest(string_split(concat_ws(',', directors, writers), ',')) AS p(person)
    WHERE person NOT IN ('', '\N')
    UNION ALL
    SELECT parentTconst, 'episode', [coalesce(kept, tconst)]
    FROM typed_title_episode LEFT JOIN entry ON old = tconst
    UNION ALL
    SELECT unnest(string_split(knownForTitles, ',')), 'fan', [nconst] FROM typed_name_basics
), tallies AS (
    SELECT kept,
           count(DISTINCT thing) FILTER (kind = 'credit') AS credits,
           count(DISTINCT thing) FILTER (kind = 'alias') AS aliases,
           count(DISTINCT thing) FILTER (kind = 'crew') AS crew,
           count(DISTINCT thing) FILTER (kind = 'episode') AS episodes,
           count(DISTINCT thing) FILTER (kind = 'fan') AS known_for
    FROM entry LEFT JOIN things USING (old)
    GROUP BY kept
)
SELECT kept AS tconst, count(*) AS entries, credits, aliases, crew, episodes, known_for,
       coalesce(sum(rating * weight) / sum(weight), max(rating) FILTER (old = kept)) AS averageRating,
       coalesce(sum(weight), max(votes) FILTER (old = kept))::BIGINT AS numVotes
FROM entry JOIN tallies USING (kept)
GROUP BY kept, credits, aliases, crew, episodes, known_for
