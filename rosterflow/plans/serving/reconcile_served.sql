WITH latest AS (
    SELECT * FROM profile_archive
    WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY sent_at DESC, record_id DESC) = 1
), compared AS (
    SELECT email, record_id, sent_at, updated_at, concat_ws(',',
        if(latest.full_name IS DISTINCT FROM served.full_name, 'full_name', NULL),
        if(latest.gender IS DISTINCT FROM served.gender, 'gender', NULL),
        if(latest.location IS DISTINCT FROM served.location, 'location', NULL),
        if(latest.city IS DISTINCT FROM served.city, 'city', NULL),
        if(latest.country IS DISTINCT FROM served.country, 'country', NULL),
        if(latest.postcode IS DISTINCT FROM served.postcode, 'postcode', NULL),
        if(latest.latitude IS DISTINCT FROM served.latitude, 'latitude', NULL),
        if(latest.longitude IS DISTINCT FROM served.longitude, 'longitude', NULL)) AS differences
    FROM latest FULL JOIN served_profiles AS served USING (email)
)
SELECT email,
       CASE WHEN compared.updated_at IS NULL THEN 'missing' WHEN sent_at IS NULL THEN 'unarchived'
            WHEN compared.updated_at < sent_at THEN 'stale'
            WHEN compared.updated_at = sent_at THEN 'conflict' ELSE 'newer' END AS finding,
       if(finding IN ('missing', 'unarchived'), NULL, differences) AS differing_fields,
       record_id, make_timestamp(epoch_us(compared.updated_at)) AS updated_at
FROM compared
WHERE differing_fields IS DISTINCT FROM ''
