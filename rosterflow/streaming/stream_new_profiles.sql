WITH visits AS (
    SELECT DISTINCT email, msg_timestamp::DATE AS utc_day,
           email IN (SELECT email FROM served_profiles) AS is_known,
           (min(msg_timestamp) OVER (PARTITION BY email))::DATE AS first_day
    FROM keyed_messages
), days AS (
    SELECT utc_day, count(*) AS active_emails, count(*) FILTER (is_known) AS known_emails,
           count(*) FILTER (NOT is_known AND utc_day = first_day) AS new_emails,
           count(*) FILTER (NOT is_known AND utc_day > first_day) AS returning_emails
    FROM visits
    GROUP BY utc_day
)
SELECT *, ((SELECT count(*) FROM served_profiles) + sum(new_emails) OVER (ORDER BY utc_day))::BIGINT
          AS table_size
FROM days
