WITH unwrapped AS MATERIALIZED (
    SELECT msg_partition, msg_offset,
           TRY_CAST(if(try(json_type(payload)) = 'VARCHAR', try(payload ->> '$'), payload) AS JSON)
               AS content
    FROM profile_messages
    WHERE email IS NULL
), listed AS (
    SELECT *, if(json_type(content) = 'ARRAY', json_extract(content, '$[*]'), [content]) AS elements
    FROM unwrapped
), candidates AS (
    SELECT msg_partition, msg_offset, unnest(elements) AS element,
           unnest(range(len(elements)))::INTEGER AS element_index
    FROM listed
), entries AS (
    SELECT msg_partition, msg_offset, element_index,
           entry.type AS kind, entry.value ->> '$' AS text,
           translate(entry.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS field
    FROM candidates, json_each(element) AS entry
    WHERE json_type(element) = 'OBJECT'
)
SELECT msg_partition, msg_offset, element_index,
       max(text) FILTER (field = 'full_name') AS full_name,
       max(text) FILTER (field = 'gender') AS gender,
       max(text) FILTER (field = 'location') AS location,
       max(text) FILTER (field = 'city') AS city,
       max(text) FILTER (field = 'country') AS country,
       max(TRY_CAST(text AS INTEGER)) FILTER (field = 'postcode' AND kind LIKE '%BIGINT')
           AS postcode,
       max(TRY_CAST(text AS FLOAT)) FILTER (field = 'latitude' AND kind <> 'VARCHAR') AS latitude,
       max(TRY_CAST(text AS FLOAT)) FILTER (field = 'longitude' AND kind <> 'VARCHAR') AS longitude,
       max(text) FILTER (field = 'email') AS email
FROM entries
GROUP BY msg_partition, msg_offset, element_index
HAVING email <> ''
