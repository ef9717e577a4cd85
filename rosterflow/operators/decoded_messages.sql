-- Every message of every topic, with the nine fields and, if the payload is a JSON object, `doc`.
WITH texts AS MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp),
           try(decode(msg_value)) AS payload
    FROM topic_messages
), docs AS MATERIALIZED (
    SELECT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS doc FROM texts
)
SELECT *,
       doc ->> '$.full_name' AS full_name,
       doc ->> '$.gender' AS gender,
       doc ->> '$.location' AS location,
       doc ->> '$.city' AS city,
       doc ->> '$.country' AS country,
       if(json_type(doc, '$.postcode') IN ('BIGINT', 'UBIGINT'),
          TRY_CAST(doc ->> '$.postcode' AS INTEGER), NULL) AS postcode,
       if(json_type(doc, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(doc ->> '$.latitude' AS FLOAT), NULL) AS latitude,
       if(json_type(doc, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(doc ->> '$.longitude' AS FLOAT), NULL) AS longitude,
       doc ->> '$.email' AS email
FROM docs
