WITH candidates AS (
    SELECT ['email', 'full_name', 'email,full_name', 'full_name,location,city,country',
            'latitude,longitude'] AS names
), keyed AS (
    SELECT (full_name, gender, location, city, country, postcode, latitude, longitude, email)
               AS content,
           unnest((SELECT names FROM candidates)) AS candidate,
           unnest([[email], [full_name], [email, full_name], [full_name, location, city, country],
                   [if(latitude = 0, '0', latitude::TEXT),
                    if(longitude = 0, '0', longitude::TEXT)]]) AS parts
    FROM (SELECT DISTINCT * FROM profile_archive)
), per_key AS (
    SELECT candidate, len([part FOR part IN parts IF part <> '']) = len(parts) AS is_stored,
           count(*) AS records, count(DISTINCT content) AS contents
    FROM keyed
    GROUP BY candidate, parts
)
SELECT candidate,
       coalesce(sum(records) FILTER (NOT is_stored), 0)::BIGINT AS rejected,
       count(*) FILTER (is_stored) AS distinct_keys,
       coalesce(sum(records - 1) FILTER (is_stored), 0)::BIGINT AS overwritten,
       count(*) FILTER (is_stored AND contents > 1) AS conflicting_keys,
       coalesce(max(records) FILTER (is_stored), 0) AS largest_key
FROM (SELECT unnest(names) AS candidate FROM candidates) LEFT JOIN per_key USING (candidate)
GROUP BY candidate
