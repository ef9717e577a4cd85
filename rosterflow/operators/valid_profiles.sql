-- The requests whose first result has all twelve values and numeric coordinates.
SELECT * FROM first_profiles WHERE is_valid
