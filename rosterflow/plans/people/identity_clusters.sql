WITH RECURSIVE people AS (
    SELECT DISTINCT email, lower(trim(regexp_replace(email, ' +', ' ', 'g'), ' ')) AS spelling,
           nullif(lower(trim(regexp_replace(
               COLUMNS(['full_name', 'location', 'city', 'country']), ' +', ' ', 'g'), ' ')), '')
    FROM profile_archive
    WHERE email <> ''
), spellings AS (
    SELECT DISTINCT email, spelling FROM people
), links AS MATERIALIZED (
    SELECT a.email, b.email AS other FROM spellings AS a JOIN spellings AS b USING (spelling)
    UNION
    SELECT a.email, b.email
    FROM people AS a JOIN people AS b USING (full_name, location, city, country)
), reached AS (
    SELECT email, email AS origin FROM spellings
    UNION
    SELECT other, origin FROM reached JOIN links USING (email) WHERE origin < other
)
SELECT email, min(origin) AS cluster_email, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY email
