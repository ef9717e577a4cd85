WITH people AS (
    SELECT email, nullif(lower(trim(regexp_replace(
        COLUMNS(['full_name', 'location', 'city', 'country']), ' +', ' ', 'g'), ' ')), '')
    FROM served_profiles
), neighbours AS (
    -- DuckDB counts edits in bytes, so each pair's code points are first mapped to single bytes.
    SELECT a.email AS email_a, b.email AS email_b, a.full_name AS name_a, b.full_name AS name_b,
           array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM people AS a JOIN people AS b USING (location, city, country)
    WHERE a.email < b.email
)
SELECT email_a, email_b,
       levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes))::INTEGER
           AS name_distance
FROM neighbours
WHERE name_distance <= 2
