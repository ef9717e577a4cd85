-- The profile messages with a usable email; `recency` is 1 for the latest of each.
SELECT *, row_number() OVER (
    PARTITION BY email ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
) AS recency
FROM profile_messages
WHERE email <> ''
