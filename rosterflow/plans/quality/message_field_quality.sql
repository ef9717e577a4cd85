WITH fields AS (
    SELECT msg_timestamp::DATE AS utc_day, doc,
           unnest(['full_name', 'gender', 'location', 'city', 'country', 'postcode', 'latitude',
                   'longitude', 'email']) AS field_name,
           unnest([full_name, gender, location, city, country, postcode::TEXT, latitude::TEXT,
                   longitude::TEXT, email]) AS decoded
    FROM profile_messages
), kinds AS (
    SELECT *, json_type(doc, '$.' || field_name) AS kind FROM fields
)
SELECT utc_day, field_name,
       count(*) FILTER (doc IS NULL) AS unreadable,
       count(*) FILTER (doc IS NOT NULL AND kind IS NULL) AS absent,
       count(*) FILTER (kind = 'NULL') AS explicit_null,
       count(*) FILTER (kind <> 'NULL' AND decoded IS NULL) AS wrong_type,
       count(decoded) AS readable
FROM kinds
GROUP BY utc_day, field_name
