SELECT fetched_at::DATE AS utc_day, count(DISTINCT run_id) AS runs, count(*) AS responses,
       count(*) FILTER (is_valid) AS published, count(*) FILTER (NOT is_valid) AS rejected
FROM first_profiles
GROUP BY utc_day
