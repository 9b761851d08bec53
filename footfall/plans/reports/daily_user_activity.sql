WITH calendar AS (
    SELECT unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE
               AS process_date
    FROM page_views
),
newcomers AS (
    SELECT email, min(process_date) AS first_date
    FROM page_views
    ANTI JOIN user_pageviews USING (email)
    WHERE email IS NOT NULL
    GROUP BY email
),
daily AS (
    SELECT c.process_date,
           count(v.process_date) AS views,
           count(v.process_date) - count(v.email) AS anonymous_views,
           count(DISTINCT n.email) AS new_users,
           count(DISTINCT v.email) - count(DISTINCT n.email) AS returning_users
    FROM calendar c
    LEFT JOIN page_views v ON v.process_date = c.process_date
    LEFT JOIN newcomers n ON n.email = v.email AND n.first_date = v.process_date
    GROUP BY c.process_date
)
SELECT *,
       (SELECT count(DISTINCT email) FROM user_pageviews)
           + (SELECT count(*) FROM newcomers WHERE first_date <= process_date) AS known_users
FROM daily
