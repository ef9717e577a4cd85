WITH writes AS (
    SELECT *, make_timestamp(epoch_us(sent_at)) AS updated_at, 'archive' AS origin
    FROM profile_archive
    UNION ALL BY NAME
    SELECT *, msg_timestamp AS updated_at, 'topic' AS origin FROM profile_messages
)
SELECT email, full_name, gender, location, city, country, postcode, latitude, longitude,
       updated_at, origin
FROM writes
WHERE email <> '' AND updated_at < TIMESTAMP '2024-09-18 09:00:00'
QUALIFY row_number() OVER (
    PARTITION BY email
    ORDER BY updated_at DESC, origin DESC, msg_partition DESC, msg_offset DESC, record_id DESC
) = 1
