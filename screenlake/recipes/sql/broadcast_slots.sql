SELECT tconst, runtimeMinutes / 60 AS hours, runtimeMinutes / 60 * 72 + 2 AS slot_minutes
FROM typed_title_basics
