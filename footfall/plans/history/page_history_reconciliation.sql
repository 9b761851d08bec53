WITH by_user AS (
    SELECT email, coalesce(sum(page_view), 0)::BIGINT AS user_views
    FROM user_pageviews
    GROUP BY email
),
by_page AS (
    SELECT email, coalesce(sum(page_view), 0)::BIGINT AS page_views
    FROM user_page_history
    GROUP BY email
)
SELECT email,
       user_views,
       page_views,
       coalesce(user_views, 0) - coalesce(page_views, 0) AS difference,
       CASE
           WHEN page_views IS NULL THEN 'no_pages'
           WHEN user_views IS NULL THEN 'no_user'
           ELSE 'totals_differ'
       END AS finding
FROM by_user
FULL JOIN by_page USING (email)
WHERE email IS NOT NULL AND user_views IS DISTINCT FROM page_views
