SELECT primaryName FROM typed_name_basics WHERE birthYear BETWEEN 1801 AND 1900
