WITH recent AS (SELECT email, count(*) AS n FROM page_views GROUP BY email),
history AS (SELECT email, sum(page_view) AS stored_total FROM user_pageviews GROUP BY email),
users AS (
    SELECT email,
           (coalesce(n, 0) + coalesce(stored_total, 0))::BIGINT AS total_views,
           coalesce(n, 0) AS recent_views
    FROM recent
    FULL JOIN history USING (email)
    WHERE email IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY total_views DESC, email))::INTEGER AS place, *
FROM users
QUALIFY place <= 100
