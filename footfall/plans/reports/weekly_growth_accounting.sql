WITH visits AS (
    SELECT DISTINCT email, date_trunc('week', process_date)::DATE AS monday FROM page_views
),
arrivals AS (
    SELECT email, min(monday) AS monday, true AS is_new
    FROM visits
    ANTI JOIN user_pageviews USING (email)
    GROUP BY email
)
SELECT monday AS week,
       count(email) FILTER (is_new) AS new_users,
       count(email) FILTER (came AND came_before) AS retained_users,
       count(email) FILTER (came_before IS NULL AND is_new IS NULL) AS resurrected_users,
       count(email) FILTER (came IS NULL) AS churned_users
FROM (SELECT email, monday, true AS came FROM visits)
FULL JOIN (SELECT email, monday + 7 AS monday, true AS came_before FROM visits)
    USING (email, monday)
LEFT JOIN arrivals USING (email, monday)
WHERE monday <= (SELECT max(monday) FROM visits)
GROUP BY monday
