SELECT country, count(*) AS profiles,
       count(*) FILTER (stored_postcode IS NULL) AS postcodes_lost,
       count(*) FILTER (postcode_type = 'VARCHAR' AND regexp_full_match(postcode, '[0-9]+'))
           AS digits_only_lost,
       max(abs(latitude - latitude::FLOAT::DOUBLE)) AS max_latitude_error,
       max(abs(longitude - longitude::FLOAT::DOUBLE)) AS max_longitude_error
FROM valid_profiles
GROUP BY country
