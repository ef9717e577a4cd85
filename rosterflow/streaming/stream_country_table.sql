SELECT country, email, city, full_name, msg_timestamp
FROM keyed_messages
WHERE recency = 1 AND country <> ''
