WITH cells AS (
    SELECT unnest(['full_name', 'gender', 'location', 'city', 'country', 'email']) AS column_name,
           unnest([full_name, gender, location, city, country, email]) AS text,
           NULL::DOUBLE AS number
    FROM served_profiles
    UNION ALL
    SELECT unnest(['postcode', 'latitude', 'longitude']), NULL,
           unnest([postcode::DOUBLE, latitude::DOUBLE, longitude::DOUBLE])
    FROM served_profiles
), frequencies AS (
    SELECT column_name, count(*) AS times, coalesce(number, length(text)) AS measure,
           coalesce(trim(text, ' ') = '', NOT isfinite(number)) AS is_blank
    FROM cells
    GROUP BY column_name, text, number
), fields AS (
    SELECT unnest(['full_name', 'gender', 'location', 'city', 'country', 'postcode', 'latitude',
                   'longitude', 'email']) AS column_name
)
SELECT column_name, coalesce(sum(times), 0)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (is_blank IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(times) FILTER (is_blank), 0)::BIGINT AS blank_count,
       count(*) FILTER (NOT is_blank) AS distinct_count,
       coalesce(max(times) FILTER (NOT is_blank), 0) AS top_count,
       min(measure) FILTER (NOT is_blank) AS min_value,
       max(measure) FILTER (NOT is_blank) AS max_value
FROM fields LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
