WITH stored AS (
    SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM served_profiles
), latest AS (
    SELECT email, full_name, gender, location, city, country, postcode, latitude, longitude,
           msg_timestamp AS updated_at
    FROM keyed_messages
    WHERE recency = 1
)
SELECT latest.*, if(stored.email IS NULL, 'inserted', 'updated') AS outcome
FROM latest LEFT JOIN stored ON stored.email = latest.email
WHERE stored.email IS NULL OR latest.updated_at >= stored.updated_at
UNION ALL BY NAME
SELECT stored.*, if(latest.email IS NULL, 'untouched', 'kept') AS outcome
FROM stored LEFT JOIN latest ON stored.email = latest.email
WHERE latest.email IS NULL OR latest.updated_at < stored.updated_at
