WITH latest AS (
    SELECT *, (full_name, gender, location, city, country, postcode, latitude, longitude) AS content
    FROM profile_archive
    WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY sent_at DESC, record_id DESC) = 1
), stored AS (
    SELECT email, updated_at AS stored_at,
           (full_name, gender, location, city, country, postcode, latitude, longitude) AS content
    FROM served_profiles
), restored AS (
    SELECT latest.* EXCLUDE (content), sent_at AS updated_at,
           CASE WHEN stored_at IS NULL THEN 'missing' WHEN stored_at < sent_at THEN 'stale'
                ELSE 'conflict' END AS repaired
    FROM latest LEFT JOIN stored ON stored.email = latest.email
    WHERE stored_at IS NULL
       OR (stored_at <= sent_at AND latest.content IS DISTINCT FROM stored.content)
)
SELECT email, full_name, gender, location, city, country, postcode, latitude, longitude,
       make_timestamp(epoch_us(updated_at)) AS updated_at, repaired
FROM (
    SELECT * FROM served_profiles ANTI JOIN restored USING (email)
    UNION ALL BY NAME
    SELECT * FROM restored
)
