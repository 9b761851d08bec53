WITH history AS (SELECT *, count(email) OVER (PARTITION BY email) AS copies FROM user_pageviews),
counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (email IS NULL) AS null_email,
           count(*) FILTER (NOT regexp_full_match(trim(email, ' '), '[^@]+@[^@]+'))
               AS malformed_email,
           count(*) FILTER (lower(trim(email, ' ')) <> email) AS untidy_email,
           count(*) FILTER (copies > 1) AS repeated_email,
           count(*) FILTER (page_view IS NULL) AS null_count,
           count(*) FILTER (page_view < 1) AS nonpositive_count,
           count(*) FILTER (created_date IS NULL OR last_active IS NULL) AS null_date,
           count(*) FILTER (last_active < created_date) AS reversed_dates,
           count(*) FILTER (created_date > '2020-07-21' OR last_active > '2020-07-21')
               AS future_date
    FROM history
)
SELECT rule_name, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule_name VALUE bad_rows)
