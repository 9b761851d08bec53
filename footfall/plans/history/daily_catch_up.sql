WITH users AS (
    SELECT email, count(*) AS n, min(process_date) AS first_date, max(process_date) AS last_date
    FROM page_views
    WHERE email IS NOT NULL
    GROUP BY email
)
SELECT coalesce(h.email, u.email) AS email,
       coalesce(h.page_view, 0) + coalesce(u.n, 0) AS page_view,
       coalesce(h.created_date, u.first_date) AS created_date,
       coalesce(u.last_date, h.last_active) AS last_active
FROM user_pageviews h
FULL JOIN users u ON h.email = u.email
UNION ALL
SELECT NULL, count(*), process_date, process_date
FROM page_views
WHERE email IS NULL
GROUP BY process_date
