WITH named AS (
    SELECT nconst, birthYear, lower(trim(primaryName, ' ')) AS name FROM typed_name_basics
), pairs AS (
    SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, a.birthYear,
           if(length(a.name) >= length(b.name), a.name, b.name) AS longer,
           if(length(a.name) >= length(b.name), b.name, a.name) AS shorter
    FROM named AS a JOIN named AS b ON a.birthYear = b.birthYear AND a.nconst < b.nconst
    -- This function counts bytes, of which a code point has at most four.
    WHERE levenshtein(a.name, b.name) <= 4
)
SELECT nconst_a, nconst_b, birthYear, (longer <> shorter)::INT AS distance
FROM pairs
WHERE longer = shorter OR list_bool_or([
    left(longer, i) = left(shorter, i)
        AND substr(longer, i + 2) IN (substr(shorter, i + 1), substr(shorter, i + 2))
    FOR i IN range(length(longer))])
