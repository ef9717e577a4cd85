WITH writes AS (
    SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM served_profiles
    UNION ALL BY NAME
    SELECT *, msg_timestamp AS updated_at FROM keyed_messages
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY updated_at, msg_partition NULLS FIRST, msg_offset) AS turn
    FROM writes
)
SELECT email, arg_max(full_name, turn) AS full_name, arg_max(gender, turn) AS gender,
       arg_max(location, turn) AS location, arg_max(city, turn) AS city,
       arg_max(country, turn) AS country, arg_max(postcode, turn) AS postcode,
       arg_max(latitude, turn) AS latitude, arg_max(longitude, turn) AS longitude,
       max(updated_at) AS updated_at
FROM numbered
GROUP BY email
