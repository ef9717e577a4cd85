SELECT request_id, nullif((result -> '$.location.postcode')::TEXT, 'null') AS postcode_json
FROM first_profiles
