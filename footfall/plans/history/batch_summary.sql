SELECT email, count(*) AS page_view, DATE '2020-07-21' AS last_active
FROM page_views
GROUP BY email
