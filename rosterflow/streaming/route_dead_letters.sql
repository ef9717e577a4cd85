WITH checked AS (
    SELECT *,
           CASE WHEN postcode IS NULL AND (doc ->> '$.postcode') IS NOT NULL THEN 'postcode'
                WHEN latitude IS NULL AND (doc ->> '$.latitude') IS NOT NULL THEN 'latitude'
                WHEN longitude IS NULL AND (doc ->> '$.longitude') IS NOT NULL THEN 'longitude'
           END AS mistyped,
           [name FOR name IN ['full_name', 'gender', 'location', 'city', 'country', 'postcode',
                              'latitude', 'longitude', 'email']
            IF doc IS NOT NULL AND json_extract_string(doc, '$.' || name) IS NULL][1] AS missing
    FROM profile_messages
)
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN mistyped IS NOT NULL THEN 'wrong_type'
            WHEN missing IS NOT NULL THEN 'missing_field' END AS reason,
       coalesce(mistyped, missing) AS field_name, octet_length(msg_value) AS payload_bytes
FROM checked
WHERE reason IS NOT NULL
