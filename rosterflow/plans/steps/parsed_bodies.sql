SELECT request_id, doc IS NOT NULL AS is_object, n_results FROM first_profiles
