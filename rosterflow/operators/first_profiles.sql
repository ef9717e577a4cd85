-- One row per request, with the values of its first result.
SELECT * FROM response_profiles WHERE result_index = 0
