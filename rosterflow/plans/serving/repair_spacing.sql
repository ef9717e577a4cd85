WITH tidied AS (
    SELECT *, trim(regexp_replace(full_name, ' +', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(location, ' +', ' ', 'g'), ' ') AS address
    FROM served_profiles
), pieces AS (
    SELECT *, string_split(name, ' ') AS words, len(words) >= 3 AND words[1] LIKE '%.' AS has_title,
           nullif(regexp_extract(address, '^([0-9]+), ', 1), '') AS street_number
    FROM tidied
)
SELECT email, name AS full_name, address AS location,
       name IS DISTINCT FROM pieces.full_name
           OR address IS DISTINCT FROM pieces.location AS changed,
       if(has_title, left(words[1], -1), NULL) AS title,
       if(has_title, words[2], NULL) AS first_name,
       if(has_title, array_to_string(words[3:], ' '), NULL) AS last_name,
       street_number, substr(address, length(street_number) + 3) AS street_name
FROM pieces
