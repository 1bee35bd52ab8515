SELECT nconst, primaryName AS name, deathYear::BIGINT - birthYear AS years_lived
FROM typed_name_basics
