SELECT email FROM page_views WHERE email IS NOT NULL
EXCEPT
SELECT email FROM user_pageviews
