SELECT topic, entry.key AS json_key,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(entry.value::TEXT, '-?[0-9]+') THEN 'integer'
            WHEN entry.type = 'DOUBLE' THEN 'decimal'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       entry.key IN ('full_name', 'gender', 'location', 'city', 'country', 'postcode', 'latitude',
                     'longitude', 'email') AS in_schema
FROM decoded_messages, json_each(doc) AS entry
GROUP BY ALL
