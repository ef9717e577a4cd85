WITH records AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
           (full_name, gender, location, city, country, postcode, latitude, longitude) AS content
    FROM profile_archive
    WHERE email <> ''
), marked AS (
    SELECT *, content IS DISTINCT FROM
              lag(content) OVER (PARTITION BY email ORDER BY sent_at, record_id) AS starts
    FROM records
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY email ORDER BY sent_at, record_id)
              AS version_no
    FROM marked
)
SELECT email, version_no, full_name, gender, location, city, country, postcode, latitude, longitude,
       min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY email ORDER BY version_no) AS valid_to,
       count(*) AS records
FROM numbered
GROUP BY email, version_no,
         full_name, gender, location, city, country, postcode, latitude, longitude
