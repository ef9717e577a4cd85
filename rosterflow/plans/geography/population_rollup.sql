WITH places AS (
    SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END
               AS grain,
           country, city, count(*) AS profiles,
           count(*) FILTER (lower(gender) = 'female') AS female,
           count(*) FILTER (lower(gender) = 'male') AS male
    FROM served_profiles
    GROUP BY ROLLUP (country, city)
)
SELECT *, profiles - female - male AS other_gender,
       if(grain = 'total', 1, profiles / sum(profiles) OVER siblings) AS parent_share,
       rank() OVER (siblings ORDER BY profiles DESC) AS parent_rank
FROM places
WINDOW siblings AS (PARTITION BY grain, if(grain = 'city', country, NULL))
