SELECT date_trunc('hour', msg_timestamp) AS hour_start, country, count(*) AS messages,
       count(*) FILTER (lower(gender) = 'female') AS female,
       count(*) FILTER (lower(gender) = 'male') AS male,
       count(*) FILTER (postcode IS NULL) AS without_postcode
FROM profile_messages
GROUP BY hour_start, country
