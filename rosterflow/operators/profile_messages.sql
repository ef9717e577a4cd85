-- The decoded messages of the profile topic.
SELECT * FROM decoded_messages WHERE topic = 'user_data'
