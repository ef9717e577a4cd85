SELECT request_id, json_path, problem FROM response_faults
