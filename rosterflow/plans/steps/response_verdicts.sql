SELECT request_id, is_valid,
       coalesce(string_agg(json_path, ',' ORDER BY json_path), '') AS faulty_paths
FROM first_profiles LEFT JOIN response_faults USING (request_id)
GROUP BY request_id, is_valid
