-- One row per fault of each request.
WITH paths AS (
    SELECT *, unnest([
        'name.title', 'name.first', 'name.last', 'gender', 'location.street.number',
        'location.street.name', 'location.city', 'location.country', 'location.postcode',
        'location.coordinates.latitude', 'location.coordinates.longitude', 'email'
    ]) AS json_path
    FROM first_profiles
    WHERE json_type(result) = 'OBJECT'
)
SELECT request_id, 'body' AS json_path, 'not_json' AS problem, true AS stops_run
FROM first_profiles WHERE doc IS NULL
UNION ALL
SELECT request_id, 'results', 'no_result', true
FROM first_profiles WHERE doc IS NOT NULL AND json_type(result) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT request_id, json_path,
       if((result ->> ('$.' || json_path)) IS NULL, 'missing', 'not_numeric'),
       json_path LIKE '%coordinates%' OR json_type(result, '$.' || json_path) IS NULL
FROM paths
WHERE (result ->> ('$.' || json_path)) IS NULL
   OR (json_path LIKE '%latitude' AND latitude IS NULL)
   OR (json_path LIKE '%longitude' AND longitude IS NULL)
