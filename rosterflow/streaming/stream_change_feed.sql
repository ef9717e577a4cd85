WITH stored AS (
    SELECT *, make_timestamp(epoch_us(updated_at)) AS msg_timestamp FROM served_profiles
), writes AS (
    SELECT message.* FROM keyed_messages AS message LEFT JOIN stored ON stored.email = message.email
    WHERE stored.email IS NULL OR message.msg_timestamp >= stored.msg_timestamp
    UNION ALL BY NAME
    SELECT * FROM stored
), preceded AS (
    SELECT *, lag(struct_pack(
        full_name, gender, location, city, country, postcode, latitude, longitude
    )) OVER (PARTITION BY email ORDER BY msg_timestamp, msg_partition NULLS FIRST, msg_offset)
        AS was
    FROM writes
), compared AS (
    SELECT *, concat_ws(',',
        if(was.full_name IS DISTINCT FROM full_name, 'full_name', NULL),
        if(was.gender IS DISTINCT FROM gender, 'gender', NULL),
        if(was.location IS DISTINCT FROM location, 'location', NULL),
        if(was.city IS DISTINCT FROM city, 'city', NULL),
        if(was.country IS DISTINCT FROM country, 'country', NULL),
        if(was.postcode IS DISTINCT FROM postcode, 'postcode', NULL),
        if(was.latitude IS DISTINCT FROM latitude, 'latitude', NULL),
        if(was.longitude IS DISTINCT FROM longitude, 'longitude', NULL)) AS differences
    FROM preceded
)
SELECT msg_partition, msg_offset, email, msg_timestamp,
       if(was IS NULL, 'insert', 'update') AS change_type,
       if(was IS NULL, NULL, differences) AS changed_fields
FROM compared
WHERE msg_offset IS NOT NULL AND (was IS NULL OR differences <> '')
