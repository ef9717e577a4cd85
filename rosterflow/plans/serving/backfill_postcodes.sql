WITH found AS (
    SELECT *, (
        SELECT doc ->> '$.postcode' FROM profile_messages AS message
        WHERE json_type(doc, '$.postcode') = 'VARCHAR' AND (doc ->> '$.postcode') <> ''
          AND message.email = served.email AND message.city = served.city
          AND regexp_replace(message.location, ' +', ' ', 'g')
            = regexp_replace(served.location, ' +', ' ', 'g')
        ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
        LIMIT 1
    ) AS sent
    FROM served_profiles AS served
)
SELECT email, coalesce(found.postcode::TEXT, sent) AS postcode,
       CASE WHEN found.postcode IS NOT NULL THEN 'stored' WHEN sent IS NOT NULL THEN 'topic'
            ELSE 'unknown' END AS origin
FROM found
