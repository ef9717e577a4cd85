WITH texts AS (
    SELECT *, doc ->> '$.latitude' AS north, doc ->> '$.longitude' AS east,
           ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS numeral,
           ['full_name', 'gender', 'location', 'city', 'country', 'postcode', 'latitude',
            'longitude', 'email'] AS known_keys
    FROM profile_messages
)
SELECT msg_partition, msg_offset, doc IS NOT NULL AS is_object,
       full_name, gender, location, city, country, doc ->> '$.postcode' AS postcode,
       if(regexp_full_match(north, numeral), TRY_CAST(north AS DOUBLE), NULL) AS latitude,
       if(regexp_full_match(east, numeral), TRY_CAST(east AS DOUBLE), NULL) AS longitude,
       email,
       if(doc IS NULL, NULL, coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN json_keys(doc) IF NOT list_contains(known_keys, name)]
       )), ','), '')) AS unknown_keys
FROM texts
