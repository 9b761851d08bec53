WITH visits AS (
    SELECT DISTINCT email, date_trunc('week', process_date)::DATE AS monday
    FROM page_views
    ANTI JOIN user_pageviews USING (email)
    WHERE email IS NOT NULL
),
members AS (SELECT *, min(monday) OVER (PARTITION BY email) AS cohort_week FROM visits),
grid AS (
    SELECT cohort_week,
           unnest(
               range(((SELECT max(process_date) FROM page_views) - cohort_week) // 7 + 1)
           )::INTEGER
               AS week_no,
           count(DISTINCT email) AS cohort_users
    FROM members
    GROUP BY cohort_week
)
SELECT g.cohort_week, week_no, cohort_users,
       count(email) AS active_users,
       count(email) / cohort_users AS retention
FROM grid g
LEFT JOIN members m ON m.cohort_week = g.cohort_week AND m.monday = g.cohort_week + 7 * week_no
GROUP BY g.cohort_week, week_no, cohort_users
