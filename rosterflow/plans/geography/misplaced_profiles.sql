WITH checked AS (
    SELECT *, CASE WHEN coalesce(isnan(latitude) OR isnan(longitude), true) THEN 'missing'
                   WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
                   WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS fault,
           radians(latitude::DOUBLE) AS north, radians(longitude::DOUBLE) AS east
    FROM served_profiles
), centres AS (
    SELECT country, city, list_sort(list(north))[(count(*) + 1) // 2] AS centre_north,
           list_sort(list(east))[(count(*) + 1) // 2] AS centre_east
    FROM checked
    WHERE fault IS NULL
    GROUP BY country, city
    HAVING count(*) >= 5
), measured AS (
    SELECT *, CASE WHEN fault IS NULL AND centre_north IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(
        1,
        pow(sin((north - centre_north) / 2), 2)
        + cos(north) * cos(centre_north) * pow(sin((east - centre_east) / 2), 2)
    ))) END AS distance_km
    FROM checked LEFT JOIN centres USING (country, city)
)
SELECT email, country, city, coalesce(fault, 'far_from_city') AS problem, distance_km
FROM measured
WHERE fault IS NOT NULL OR distance_km > 100
