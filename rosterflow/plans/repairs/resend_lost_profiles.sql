WITH firsts AS (
    SELECT min(msg_offset) AS first_offset, arg_min(msg_timestamp, msg_offset) AS stamp
    FROM profile_messages GROUP BY msg_partition
), newest AS (
    SELECT msg_timestamp FROM profile_messages ORDER BY msg_timestamp DESC LIMIT 10
)
SELECT full_name, gender, location, city, country, postcode, postcode_is_number,
       latitude, longitude, email
FROM valid_profiles AS profile
WHERE fetched_at >= (SELECT coalesce(max(stamp) FILTER (first_offset > 0), min(stamp)) FROM firsts)
  AND fetched_at + INTERVAL 1 HOUR <= (SELECT min(msg_timestamp) FROM newest)
  AND NOT EXISTS (
    SELECT 1 FROM profile_messages AS message
    WHERE message.email = profile.email
      AND regexp_replace(message.full_name, ' +', ' ', 'g')
        = regexp_replace(profile.full_name, ' +', ' ', 'g')
      AND msg_timestamp BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
  )
