WITH stops AS (
    SELECT run_id, min(request_id) AS failed_request
    FROM response_faults JOIN first_profiles USING (request_id)
    WHERE stops_run
    GROUP BY run_id
)
SELECT legacy_full_name AS full_name, gender, legacy_location AS location, city, country,
       postcode, postcode_is_number, latitude, longitude, email
FROM first_profiles LEFT JOIN stops USING (run_id)
WHERE failed_request IS NULL OR request_id < failed_request
