SELECT request_id, json_type(result) IS NOT DISTINCT FROM 'OBJECT' AS has_profile, email,
       greatest(n_results - 1, 0) AS dropped_results
FROM first_profiles
