-- One row per element of each request's results, and one with index 0 for a request without any.
WITH docs AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           if(try(json_type(body)) = 'OBJECT', body, NULL) AS doc
    FROM api_responses
), counted AS (
    SELECT *,
           if(json_type(doc, '$.results') = 'ARRAY',
              json_array_length(doc, '$.results')::INTEGER, NULL) AS n_results
    FROM docs
), elements AS (
    SELECT *, unnest(range(greatest(n_results, 1)))::INTEGER AS result_index FROM counted
), results AS (
    SELECT *, doc -> ('$.results[' || result_index || ']') AS result,
           ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS numeral
    FROM elements
), lifted AS (
    SELECT *,
           result ->> '$.name.title' AS title,
           result ->> '$.name.first' AS first_name,
           result ->> '$.name.last' AS last_name,
           result ->> '$.gender' AS gender,
           result ->> '$.location.street.number' AS street_number,
           result ->> '$.location.street.name' AS street_name,
           result ->> '$.location.city' AS city,
           result ->> '$.location.country' AS country,
           result ->> '$.location.postcode' AS postcode,
           json_type(result, '$.location.postcode') AS postcode_type,
           result ->> '$.location.coordinates.latitude' AS latitude_text,
           result ->> '$.location.coordinates.longitude' AS longitude_text,
           result ->> '$.email' AS email
    FROM results
), typed AS (
    SELECT *,
           coalesce(postcode_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS postcode_is_number,
           if(postcode_type IN ('BIGINT', 'UBIGINT'), TRY_CAST(postcode AS INTEGER), NULL)
               AS stored_postcode,
           if(regexp_full_match(latitude_text, numeral), TRY_CAST(latitude_text AS DOUBLE), NULL)
               AS latitude,
           if(regexp_full_match(longitude_text, numeral), TRY_CAST(longitude_text AS DOUBLE), NULL)
               AS longitude
    FROM lifted
)
SELECT *,
       title || '. ' || first_name || ' ' || last_name AS full_name,
       street_number || ', ' || street_name AS location,
       coalesce(title, 'None') || '. ' || coalesce(first_name, 'None') || repeat(' ', 27)
           || coalesce(last_name, 'None') AS legacy_full_name,
       coalesce(street_number, 'None') || ',' || repeat(' ', 26) || coalesce(street_name, 'None')
           AS legacy_location,
       (title || first_name || last_name || gender || street_number || street_name || city
           || country || postcode || latitude || longitude || email) IS NOT NULL AS is_valid
FROM typed
